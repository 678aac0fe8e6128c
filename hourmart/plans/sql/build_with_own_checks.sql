WITH star_groups AS (
    SELECT DISTINCT project_id, employee_version_id, date_trunc('month', entry_date) AS report_month
    FROM src_timesheet_entries e
    JOIN src_employees v ON v.employee_id = e.employee_id
        AND v.valid_from::DATE <= e.entry_date
        AND e.entry_date < coalesce(v.valid_to::DATE, DATE '9999-12-31')
    WHERE e.is_approved
), snapshot_groups AS (
    SELECT DISTINCT projectid, employeeid FROM timesheet_entries JOIN projects USING (projectid)
    WHERE isapproved = 1 AND entrydate BETWEEN DATE '2024-10-01' AND DATE '2024-10-31'
        AND (status IN ('Active', 'OnHold') OR status = 'Closed' AND closeddate >= DATE '2024-07-01')
), gates(check_name, model, severity, failures) AS (
    SELECT 'binary_active', 'stg_employees', 'error', count(*)
    FROM employees WHERE isactive NOT IN (0, 1)
    UNION ALL
    SELECT 'budget_sign', 'dim_project', 'error', count(*) FROM src_projects WHERE budget_usd < 0
), passed AS (
    SELECT check_name FROM gates WHERE failures = 0
), counts AS (
    FROM gates
    UNION ALL
    SELECT 'known_status', 'stg_src_projects', 'warn', count(*)
    FROM src_projects WHERE status NOT IN ('Active', 'OnHold', 'Closed', 'Cancelled')
    UNION ALL
    SELECT 'one_current', 'dim_employee', 'warn', count(employee_id)
    FROM (SELECT employee_id FROM src_employees WHERE is_current GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'has_role', 'fct_project_monthly', 'warn',
        if('binary_active' IN (FROM passed), count(*), NULL)
    FROM snapshot_groups LEFT JOIN (FROM employees WHERE isactive = 1) USING (employeeid)
    WHERE role IS NULL
    UNION ALL
    SELECT 'in_calendar', 'fct_timesheet_monthly', 'warn',
        if('budget_sign' IN (FROM passed), count(*), NULL)
    FROM star_groups JOIN src_projects USING (project_id)
    WHERE year(report_month) NOT BETWEEN 2020 AND 2030
)
SELECT *, CASE WHEN failures IS NULL THEN 'skipped' WHEN failures = 0 THEN 'passed'
    WHEN severity = 'error' THEN 'failed' ELSE 'warned' END AS status
FROM counts
