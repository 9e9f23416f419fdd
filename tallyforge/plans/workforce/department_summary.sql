WITH open_rows AS (
    FROM staff_history WHERE coalesce(to_date, DATE '9999-12-31') = DATE '9999-12-31'
), current_manager AS (
    SELECT dept_no, emp_no AS manager_no FROM open_rows WHERE kind = 'manager'
    QUALIFY row_number() OVER (PARTITION BY dept_no ORDER BY from_date DESC, emp_no DESC) = 1
), records AS (
    SELECT DISTINCT * FROM staff_history WHERE kind = 'salary' AND salary IS NOT NULL
), teams AS (
    SELECT members.dept_no, count(DISTINCT emp_no) AS staff, avg(salary) AS mean_salary
    FROM (SELECT DISTINCT dept_no, emp_no FROM open_rows WHERE kind = 'dept') members
    LEFT JOIN records USING (emp_no)
    GROUP BY ALL
), departments AS (
    SELECT dept_no, count(*) FILTER (kind = 'dept') = 0 AS never_staffed,
           count(DISTINCT emp_no) FILTER (kind = 'manager') AS managers
    FROM staff_history
    WHERE kind IN ('dept', 'manager') AND dept_no IS NOT NULL
    GROUP BY dept_no
)
SELECT dept_no, coalesce(staff, 0) AS staff, never_staffed, managers, manager_no,
       (manager_no IS NOT NULL AND staff > 5) IS TRUE AS large_team, mean_salary
FROM departments LEFT JOIN teams USING (dept_no) LEFT JOIN current_manager USING (dept_no)
