WITH dated AS (
    SELECT *, from_date <= '2020-01-01' AND (to_date IS NULL OR to_date > '2020-01-01') AS early,
           from_date <= '2024-12-31' AND (to_date IS NULL OR to_date > '2024-12-31') AS late
    FROM staff_history
), memberships AS (
    SELECT emp_no, dept_no,
           CASE WHEN NOT bool_or(late) THEN 'only_before' WHEN bool_or(early) THEN 'both' ELSE 'only_after' END AS presence
    FROM dated
    WHERE kind = 'dept' AND dept_no IS NOT NULL AND (early OR late)
    GROUP BY emp_no, dept_no
), salaries AS (
    SELECT emp_no, max(salary) FILTER (early) AS salary_before, max(salary) FILTER (late) AS salary_after
    FROM dated
    WHERE kind = 'salary'
    GROUP BY emp_no
)
SELECT *, salary_before IS NOT DISTINCT FROM salary_after AS same_salary,
       (same_salary OR abs(salary_before - salary_after) <= 2 + 0.00001 * abs(salary_after)) IS TRUE AS close_salary
FROM memberships LEFT JOIN salaries USING (emp_no)
