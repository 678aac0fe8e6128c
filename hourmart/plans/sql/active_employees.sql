SELECT * EXCLUDE (isactive)
FROM employees e(employee_id, employee_name, department, role, team_code)
WHERE isactive = 1
