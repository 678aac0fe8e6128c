WITH orphans(table_name, column_name, missing_value) AS (
    SELECT 'timesheet_entries', 'projectid', projectid
        FROM timesheet_entries ANTI JOIN projects USING (projectid)
    UNION ALL SELECT 'timesheet_entries', 'employeeid', employeeid
        FROM timesheet_entries ANTI JOIN employees USING (employeeid)
    UNION ALL SELECT 'src_timesheet_entries', 'project_id', project_id
        FROM src_timesheet_entries ANTI JOIN src_projects USING (project_id)
    UNION ALL SELECT 'src_timesheet_entries', 'employee_id', employee_id
        FROM src_timesheet_entries ANTI JOIN src_employees USING (employee_id)
    UNION ALL SELECT 'src_projects', 'project_manager_id', project_manager_id
        FROM src_projects ANTI JOIN src_employees ON employee_id = project_manager_id
    UNION ALL SELECT 'src_projects', 'client_id', client_id
        FROM src_projects ANTI JOIN src_clients USING (client_id)
    UNION ALL SELECT 'src_projects', 'office_id', office_id
        FROM src_projects ANTI JOIN src_offices USING (office_id)
)
SELECT *, count(*) AS child_rows FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
