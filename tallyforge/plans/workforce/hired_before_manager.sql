SELECT DISTINCT d.emp_no, m.emp_no AS manager_no, d.dept_no, e.hire_date, boss.hire_date AS manager_hire_date
FROM staff_history d
JOIN staff_history m ON m.dept_no = d.dept_no
JOIN employees e ON e.emp_no = d.emp_no
JOIN employees boss ON boss.emp_no = m.emp_no
WHERE d.kind = 'dept' AND m.kind = 'manager' AND e.hire_date < boss.hire_date
