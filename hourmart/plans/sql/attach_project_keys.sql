WITH monthly AS (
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
)
SELECT project_key, employee_key, report_month, client_id AS client_key, office_id AS office_key,
    billable_hours::DOUBLE AS billable_hours, non_billable_hours::DOUBLE AS non_billable_hours,
    total_hours::DOUBLE AS total_hours, revenue_usd::DOUBLE AS revenue_usd
FROM monthly JOIN src_projects ON project_id = project_key
