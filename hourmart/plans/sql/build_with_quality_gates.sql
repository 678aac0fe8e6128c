WITH monthly_hours AS (
    SELECT (year(entrydate) * 100 + month(entrydate))::INT AS snapshot_month,
        projectid AS project_id, employeeid AS employee_id,
        sum(if(isbillable = 1, hours, 0)) AS billable_hours,
        sum(if(isbillable = 0, hours, 0)) AS non_billable_hours,
        sum(hours::DECIMAL(19, 2) * hourlyrate) AS revenue_usd
    FROM timesheet_entries
    WHERE isapproved = 1
    GROUP BY ALL
), monthly AS (
    SELECT e.project_id AS project_key, v.employee_version_id AS employee_key,
        date_trunc('month', entry_date)::DATE AS report_month,
        sum(if(is_billable, hours, 0)) AS billable_hours,
        sum(if(NOT is_billable, hours, 0)) AS non_billable_hours,
        sum(hours) AS total_hours,
        sum(if(is_billable, hours::DECIMAL(19, 2) * hourly_rate_usd, 0)) AS revenue_usd
    FROM src_timesheet_entries e
    JOIN src_employees v ON v.employee_id = e.employee_id
        AND v.valid_from::DATE <= e.entry_date
        AND e.entry_date < coalesce(v.valid_to::DATE, DATE '9999-12-31')
    WHERE e.is_approved
    GROUP BY ALL
), fct_project_monthly AS (
    SELECT monthly_hours.* FROM monthly_hours JOIN projects ON projectid = project_id
    WHERE snapshot_month = 202410
        AND (status IN ('Active', 'OnHold') OR status = 'Closed' AND closeddate >= DATE '2024-07-01')
), fct_timesheet_monthly AS (
    SELECT monthly.*, client_id AS client_key, office_id AS office_key
    FROM monthly JOIN src_projects ON project_id = project_key
),
stg_projects AS (SELECT projectid AS project_id, budgetusd AS budget_usd FROM projects),
stg_employees AS (SELECT employeeid AS employee_id FROM employees),
stg_timesheet_entries AS (
    SELECT projectid AS project_id, employeeid AS employee_id, hours FROM timesheet_entries),
stg_src_projects AS (FROM src_projects),
stg_src_employees AS (FROM src_employees),
stg_src_timesheet_entries AS (FROM src_timesheet_entries WHERE is_approved),
dim_project AS (SELECT project_id AS project_key, budget_usd FROM src_projects),
dim_employee AS (SELECT employee_version_id AS employee_key, * FROM src_employees),
dim_client AS (SELECT DISTINCT client_id AS client_key FROM src_projects WHERE client_id IS NOT NULL),
dim_office AS (SELECT DISTINCT office_id AS office_key FROM src_projects WHERE office_id IS NOT NULL),
dim_date AS (FROM generate_series(DATE '2020-01-01', DATE '2030-12-01', INTERVAL 1 MONTH) t(date_key)),
checks(model, check_name, column_name, failures) AS (
    SELECT 'stg_projects', 'unique', 'project_id', count(project_id)
        FROM (SELECT project_id FROM stg_projects GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'stg_employees', 'unique', 'employee_id', count(employee_id)
        FROM (SELECT employee_id FROM stg_employees GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'stg_src_projects', 'unique', 'project_id', count(project_id)
        FROM (SELECT project_id FROM stg_src_projects GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'stg_src_employees', 'unique', 'employee_version_id', count(employee_version_id)
        FROM (SELECT employee_version_id FROM stg_src_employees GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'stg_src_timesheet_entries', 'unique', 'entry_id', count(entry_id)
        FROM (SELECT entry_id FROM stg_src_timesheet_entries GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_project', 'unique', 'project_key', count(project_key)
        FROM (SELECT project_key FROM dim_project GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_employee', 'unique', 'employee_key', count(employee_key)
        FROM (SELECT employee_key FROM dim_employee GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_client', 'unique', 'client_key', count(client_key)
        FROM (SELECT client_key FROM dim_client GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_office', 'unique', 'office_key', count(office_key)
        FROM (SELECT office_key FROM dim_office GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_date', 'unique', 'date_key', count(date_key)
        FROM (SELECT date_key FROM dim_date GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'stg_projects', 'not_null', 'project_id', count(*)
        FROM stg_projects WHERE project_id IS NULL
    UNION ALL SELECT 'stg_employees', 'not_null', 'employee_id', count(*)
        FROM stg_employees WHERE employee_id IS NULL
    UNION ALL SELECT 'stg_src_projects', 'not_null', 'project_id', count(*)
        FROM stg_src_projects WHERE project_id IS NULL
    UNION ALL SELECT 'stg_src_employees', 'not_null', 'employee_version_id', count(*)
        FROM stg_src_employees WHERE employee_version_id IS NULL
    UNION ALL SELECT 'stg_src_timesheet_entries', 'not_null', 'entry_id', count(*)
        FROM stg_src_timesheet_entries WHERE entry_id IS NULL
    UNION ALL SELECT 'dim_project', 'not_null', 'project_key', count(*)
        FROM dim_project WHERE project_key IS NULL
    UNION ALL SELECT 'dim_employee', 'not_null', 'employee_key', count(*)
        FROM dim_employee WHERE employee_key IS NULL
    UNION ALL SELECT 'dim_client', 'not_null', 'client_key', count(*)
        FROM dim_client WHERE client_key IS NULL
    UNION ALL SELECT 'dim_office', 'not_null', 'office_key', count(*)
        FROM dim_office WHERE office_key IS NULL
    UNION ALL SELECT 'dim_date', 'not_null', 'date_key', count(*)
        FROM dim_date WHERE date_key IS NULL
    UNION ALL SELECT 'stg_timesheet_entries', 'not_null', 'project_id', count(*)
        FROM stg_timesheet_entries WHERE project_id IS NULL
    UNION ALL SELECT 'stg_timesheet_entries', 'not_null', 'employee_id', count(*)
        FROM stg_timesheet_entries WHERE employee_id IS NULL
    UNION ALL SELECT 'fct_project_monthly', 'not_null', 'snapshot_month', count(*)
        FROM fct_project_monthly WHERE snapshot_month IS NULL
    UNION ALL SELECT 'fct_project_monthly', 'not_null', 'project_id', count(*)
        FROM fct_project_monthly WHERE project_id IS NULL
    UNION ALL SELECT 'fct_project_monthly', 'not_null', 'employee_id', count(*)
        FROM fct_project_monthly WHERE employee_id IS NULL
    UNION ALL SELECT 'stg_src_employees', 'not_null', 'employee_id', count(*)
        FROM stg_src_employees WHERE employee_id IS NULL
    UNION ALL SELECT 'stg_src_timesheet_entries', 'not_null', 'project_id', count(*)
        FROM stg_src_timesheet_entries WHERE project_id IS NULL
    UNION ALL SELECT 'stg_src_timesheet_entries', 'not_null', 'employee_id', count(*)
        FROM stg_src_timesheet_entries WHERE employee_id IS NULL
    UNION ALL SELECT 'stg_src_timesheet_entries', 'not_null', 'entry_date', count(*)
        FROM stg_src_timesheet_entries WHERE entry_date IS NULL
    UNION ALL SELECT 'dim_employee', 'not_null', 'employee_id', count(*)
        FROM dim_employee WHERE employee_id IS NULL
    UNION ALL SELECT 'dim_employee', 'not_null', 'valid_from', count(*)
        FROM dim_employee WHERE valid_from IS NULL
    UNION ALL SELECT 'fct_timesheet_monthly', 'not_null', 'project_key', count(*)
        FROM fct_timesheet_monthly WHERE project_key IS NULL
    UNION ALL SELECT 'fct_timesheet_monthly', 'not_null', 'employee_key', count(*)
        FROM fct_timesheet_monthly WHERE employee_key IS NULL
    UNION ALL SELECT 'fct_timesheet_monthly', 'not_null', 'report_month', count(*)
        FROM fct_timesheet_monthly WHERE report_month IS NULL
    UNION ALL SELECT 'fct_timesheet_monthly', 'relationships', 'project_key', count(project_key)
        FROM fct_timesheet_monthly ANTI JOIN dim_project USING (project_key)
    UNION ALL SELECT 'fct_timesheet_monthly', 'relationships', 'employee_key', count(employee_key)
        FROM fct_timesheet_monthly ANTI JOIN dim_employee USING (employee_key)
    UNION ALL SELECT 'fct_timesheet_monthly', 'relationships', 'client_key', count(client_key)
        FROM fct_timesheet_monthly ANTI JOIN dim_client USING (client_key)
    UNION ALL SELECT 'fct_timesheet_monthly', 'relationships', 'office_key', count(office_key)
        FROM fct_timesheet_monthly ANTI JOIN dim_office USING (office_key)
    UNION ALL SELECT 'stg_src_timesheet_entries', 'daily_hours', 'hours', count(*)
        FROM (SELECT 1 FROM stg_src_timesheet_entries
            GROUP BY employee_id, entry_date HAVING sum(hours) > 24)
), sizes(model, row_count, control_total) AS (
    SELECT 'stg_projects', count(*), coalesce(sum(budget_usd), 0)::DOUBLE
        FROM stg_projects
    UNION ALL SELECT 'stg_employees', count(*), NULL FROM stg_employees
    UNION ALL SELECT 'stg_timesheet_entries', count(*), coalesce(sum(hours), 0)::DOUBLE
        FROM stg_timesheet_entries
    UNION ALL SELECT 'stg_src_projects', count(*), coalesce(sum(budget_usd), 0)::DOUBLE
        FROM stg_src_projects
    UNION ALL SELECT 'stg_src_employees', count(*), NULL FROM stg_src_employees
    UNION ALL SELECT 'stg_src_timesheet_entries', count(*), coalesce(sum(hours), 0)::DOUBLE
        FROM stg_src_timesheet_entries
    UNION ALL SELECT 'dim_project', count(*), coalesce(sum(budget_usd), 0)::DOUBLE
        FROM dim_project
    UNION ALL SELECT 'dim_employee', count(*), NULL FROM dim_employee
    UNION ALL SELECT 'dim_client', count(*), NULL FROM dim_client
    UNION ALL SELECT 'dim_office', count(*), NULL FROM dim_office
    UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
    UNION ALL SELECT 'fct_project_monthly', count(*), coalesce(sum(revenue_usd), 0)::DOUBLE
        FROM fct_project_monthly
    UNION ALL SELECT 'fct_timesheet_monthly', count(*), coalesce(sum(revenue_usd), 0)::DOUBLE
        FROM fct_timesheet_monthly
), built AS (
    SELECT model, row_count, count(*) FILTER (failures > 0) AS failed_checks
    FROM sizes JOIN checks USING (model) GROUP BY ALL
), upstream(model, ancestors) AS (VALUES
    ('fct_project_monthly', ['stg_projects', 'stg_employees', 'stg_timesheet_entries']),
    ('dim_project', ['stg_src_projects']),
    ('dim_client', ['stg_src_projects']),
    ('dim_office', ['stg_src_projects']),
    ('dim_employee', ['stg_src_employees']),
    ('fct_timesheet_monthly', ['stg_src_timesheet_entries', 'stg_src_projects', 'stg_src_employees',
        'dim_project', 'dim_employee'])
), gated AS (
    SELECT *, severity = 'error' AND model IN (
        SELECT u.model FROM upstream u JOIN built b ON list_contains(u.ancestors, b.model)
        WHERE b.failed_checks > 0) AS skipped
    FROM (SELECT *, unnest(['error', 'warn']) AS severity FROM built)
)
SELECT severity, model, if(skipped, 'skipped', if(failed_checks > 0, 'failed', 'passed')) AS status,
    if(skipped, NULL, failed_checks) AS failed_checks, if(skipped, NULL, row_count) AS row_count
FROM gated
