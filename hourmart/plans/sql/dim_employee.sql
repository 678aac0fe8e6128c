SELECT employee_version_id AS employee_key, * EXCLUDE (employee_version_id)
    REPLACE (coalesce(strftime(valid_to, '%Y-%m-%d %H:%M:%S'), '9999-12-31 00:00:00') AS valid_to)
FROM src_employees
