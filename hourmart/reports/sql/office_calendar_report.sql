WITH work AS (
    SELECT e.*, p.* EXCLUDE (project_id), v.* EXCLUDE (employee_id)
    FROM src_timesheet_entries e
    JOIN src_projects p ON p.project_id = e.project_id
    JOIN src_employees v ON v.employee_id = e.employee_id
        AND v.valid_from::DATE <= e.entry_date
        AND e.entry_date < coalesce(v.valid_to::DATE, DATE '9999-12-31')
    WHERE e.is_approved
), grid AS (
    SELECT office_id, unnest(generate_series(DATE '2020-01-01', DATE '2030-12-01',
        INTERVAL 1 MONTH))::DATE AS report_month
    FROM (SELECT DISTINCT office_id FROM src_projects WHERE office_id IS NOT NULL)
), months AS (
    SELECT grid.office_id, report_month, coalesce(sum(hours) FILTER (is_billable), 0) AS billable,
        coalesce(sum(hours), 0) AS total,
        coalesce(sum(hours::DECIMAL(19, 2) * hourly_rate_usd) FILTER (is_billable), 0) AS revenue
    FROM grid LEFT JOIN work ON work.office_id = grid.office_id
        AND date_trunc('month', entry_date)::DATE = report_month
    GROUP BY ALL
)
SELECT office_id, report_month, billable::DOUBLE AS billable_hours, total::DOUBLE AS total_hours,
    revenue::DOUBLE AS revenue_usd,
    (sum(revenue) OVER (PARTITION BY office_id, date_trunc('quarter', report_month)
        ORDER BY report_month))::DOUBLE AS quarter_to_date_usd,
    (sum(revenue) OVER (PARTITION BY office_id, year(report_month)
        ORDER BY report_month))::DOUBLE AS year_to_date_usd
FROM months
