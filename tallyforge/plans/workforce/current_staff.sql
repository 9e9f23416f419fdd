WITH open_rows AS (
    FROM staff_history WHERE coalesce(to_date, DATE '9999-12-31') = DATE '9999-12-31'
), current_dept AS (
    FROM open_rows WHERE kind = 'dept'
    QUALIFY row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC, dept_no DESC NULLS LAST) = 1
), current_title AS (
    FROM open_rows WHERE kind = 'title'
    QUALIFY row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC, title DESC NULLS LAST) = 1
), current_salary AS (
    FROM open_rows WHERE kind = 'salary'
    QUALIFY row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC, salary DESC NULLS LAST) = 1
), current_manager AS (
    SELECT dept_no, emp_no AS manager_no FROM open_rows WHERE kind = 'manager'
    QUALIFY row_number() OVER (PARTITION BY dept_no ORDER BY from_date DESC, emp_no DESC) = 1
)
SELECT e.emp_no, first_name, last_name, d.dept_no, t.title, s.salary, s.from_date AS salary_since, manager_no
FROM employees e
JOIN current_dept d ON d.emp_no = e.emp_no
LEFT JOIN current_title t ON t.emp_no = e.emp_no
LEFT JOIN current_salary s ON s.emp_no = e.emp_no
LEFT JOIN current_manager m ON m.dept_no = d.dept_no
