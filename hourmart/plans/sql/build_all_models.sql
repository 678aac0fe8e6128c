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
sizes(model, row_count, control_total) AS (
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
)
SELECT model, if(model LIKE 'stg%', 'view', 'table') AS kind, row_count, control_total
FROM sizes
