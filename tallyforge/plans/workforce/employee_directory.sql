SELECT emp_no, first_name || ' ' || last_name AS full_name, replace(upper(full_name), 'ẞ', 'SS') AS upper_name,
       length(first_name)::INT AS first_name_length, replace(last_name, 'a', 'A') AS marked_last_name,
       year(hire_date)::INT AS hire_year, monthname(hire_date) AS hire_month,
       year(age(TIMESTAMP '2025-01-01', birth_date::TIMESTAMP))::INT AS age,
       year(age(TIMESTAMP '2025-01-01', hire_date::TIMESTAMP))::INT AS tenure,
       row_number() OVER (ORDER BY hire_date NULLS LAST, emp_no) AS seniority
FROM employees
