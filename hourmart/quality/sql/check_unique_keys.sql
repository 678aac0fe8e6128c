SELECT table_name, key_value, count(*) AS occurrences
FROM (
    SELECT 'src_projects' AS table_name, project_id AS key_value FROM src_projects
    UNION ALL SELECT 'src_employees', employee_version_id FROM src_employees
    UNION ALL SELECT 'src_timesheet_entries', entry_id FROM src_timesheet_entries WHERE is_approved
)
GROUP BY ALL HAVING count(*) > 1
