WITH records AS (
    SELECT DISTINCT * FROM staff_history WHERE kind = 'salary' AND salary IS NOT NULL
), pay AS (
    SELECT emp_no, members.dept_no, salary, avg(salary) OVER (PARTITION BY members.dept_no) AS dept_mean
    FROM (SELECT DISTINCT emp_no, dept_no FROM staff_history WHERE kind = 'dept' AND dept_no IS NOT NULL) members
    JOIN records USING (emp_no)
)
SELECT emp_no, dept_no, max(salary) AS top_salary, dept_mean,
       max(salary) > (SELECT avg(salary) FROM records) AS above_company,
       max(salary) = (SELECT max(salary) FROM records) AS is_maximum
FROM pay
WHERE emp_no IN (SELECT emp_no FROM employees)
GROUP BY emp_no, dept_no, dept_mean
HAVING max(salary) > dept_mean
