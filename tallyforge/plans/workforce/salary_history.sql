WITH periods AS (
    SELECT emp_no, from_date, coalesce(to_date, DATE '9999-12-31') AS to_date, salary
    FROM (SELECT DISTINCT * FROM staff_history WHERE kind = 'salary')
)
SELECT emp_no, row_number() OVER career::INT AS period_no, from_date, to_date,
       nullif(from_date, to_date) AS effective_from, salary, round(salary::DECIMAL(18, 1), -3)::BIGINT AS salary_rounded,
       lag(salary) OVER career AS previous_salary, lead(salary) OVER career AS next_salary,
       first_value(salary) OVER career AS first_salary, last_value(salary) OVER career AS last_salary,
       salary::BIGINT - lag(salary) OVER career AS salary_change
FROM periods
WINDOW career AS (PARTITION BY emp_no ORDER BY from_date, to_date, salary NULLS FIRST
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
