WITH open_rows AS (
    FROM staff_history WHERE coalesce(to_date, DATE '9999-12-31') = DATE '9999-12-31'
), current_dept AS (
    FROM open_rows WHERE kind = 'dept'
    QUALIFY row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC, dept_no DESC NULLS LAST) = 1
), current_salary AS (
    FROM open_rows WHERE kind = 'salary'
    QUALIFY row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC, salary DESC NULLS LAST) = 1
), earners AS (
    SELECT 'company' AS scope, emp_no, salary FROM current_salary
    UNION
    SELECT d.dept_no, emp_no, s.salary FROM current_salary s JOIN current_dept d USING (emp_no)
)
SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY salary DESC, emp_no)::INT AS position, emp_no, salary,
       rank() OVER falling::INT AS salary_rank, dense_rank() OVER falling::INT AS dense_salary_rank
FROM earners
WHERE scope IS NOT NULL AND salary IS NOT NULL
WINDOW falling AS (PARTITION BY scope ORDER BY salary DESC)
QUALIFY position <= 5
