FROM employees e(employee_id, employee_name, department, role, team_code, is_active)
