WITH RECURSIVE chains AS (
    SELECT emp_no, [emp_no] AS path
    FROM employees
    WHERE reports_to IS NULL OR reports_to NOT IN (SELECT emp_no FROM employees)
    UNION ALL
    SELECT e.emp_no, list_append(path, e.emp_no) FROM employees e JOIN chains ON e.reports_to = chains.emp_no
), below AS (
    SELECT emp_no, count(*) - 1 AS subordinates FROM (SELECT unnest(path) AS emp_no FROM chains) GROUP BY emp_no
)
SELECT emp_no, path[1] AS root_no, (len(path) - 1)::INT AS depth, subordinates, path IS NULL AS in_loop
FROM employees LEFT JOIN chains USING (emp_no) LEFT JOIN below USING (emp_no)
