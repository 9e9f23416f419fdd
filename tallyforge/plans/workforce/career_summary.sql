WITH careers AS (
    SELECT emp_no, count(DISTINCT dept_no) FILTER (kind = 'dept') AS departments,
           count(DISTINCT title) FILTER (kind = 'title') AS titles,
           string_agg(title, ' > ' ORDER BY from_date, title) FILTER (kind = 'title') AS title_path,
           count(*) FILTER (kind = 'manager') = 0 AS never_manager, count(*) FILTER (kind = 'salary') = 0 AS no_salary
    FROM employees LEFT JOIN (SELECT DISTINCT * FROM staff_history) USING (emp_no)
    GROUP BY emp_no
)
SELECT emp_no, departments, departments > 1 AS moved, titles, titles = 1 AS title_unchanged, title_path,
       never_manager, no_salary
FROM careers
