WITH salaries AS (SELECT DISTINCT * FROM staff_history WHERE kind = 'salary' AND salary IS NOT NULL)
SELECT emp_no,
    CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Unknown' END AS gender_label,
    coalesce(job_title, 'Unknown') AS job_title,
    coalesce(regexp_full_match(last_name, '[A-Za-z]+'), false) AS plain_name,
    hire_date + 30 AS review_date,
    EXISTS (FROM salaries s WHERE s.emp_no = e.emp_no AND s.from_date <= e.hire_date + 30) AS paid_by_review,
    EXISTS (
        FROM salaries s WHERE s.emp_no = e.emp_no AND s.salary > (SELECT avg(salary) FROM salaries)
    ) AS above_average,
    NOT EXISTS (FROM employees r WHERE r.reports_to = e.emp_no) AS no_reports
FROM employees e
WHERE emp_no NOT IN (SELECT emp_no FROM staff_history WHERE kind = 'manager')
