WITH candidates(table_name, row_id, project_id, employee_id, entry_date, hours, lacking) AS (
    SELECT 'timesheet_entries', NULL, projectid, employeeid, entrydate, hours,
        [if(projectid IS NULL, 'projectid', NULL), if(employeeid IS NULL, 'employeeid', NULL)]
    FROM timesheet_entries
    UNION ALL
    SELECT 'src_timesheet_entries', entry_id, project_id, employee_id, entry_date, hours,
        [if(project_id IS NULL, 'project_id', NULL), if(employee_id IS NULL, 'employee_id', NULL),
            if(entry_date IS NULL, 'entry_date', NULL)]
    FROM src_timesheet_entries WHERE is_approved
    UNION ALL
    SELECT 'src_employees', employee_version_id, NULL, employee_id, NULL, NULL,
        [if(employee_id IS NULL, 'employee_id', NULL), if(valid_from IS NULL, 'valid_from', NULL)]
    FROM src_employees
)
SELECT table_name, column_name, row_id, project_id, employee_id, entry_date, hours::DOUBLE AS hours
FROM (SELECT *, unnest(lacking) AS column_name FROM candidates)
WHERE column_name IS NOT NULL
