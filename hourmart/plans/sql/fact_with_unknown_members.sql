WITH credited AS (
    SELECT e.*, v.employee_version_id
    FROM src_timesheet_entries e
    LEFT JOIN src_employees v ON v.employee_id = e.employee_id
        AND v.valid_from::DATE <= e.entry_date
        AND e.entry_date < coalesce(v.valid_to::DATE, DATE '9999-12-31')
    WHERE is_approved AND project_id IS NOT NULL AND e.employee_id IS NOT NULL
        AND entry_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY entry_id ORDER BY valid_from DESC, employee_version_id DESC) = 1
)
SELECT project_id AS project_key, employee_id, employee_version_id AS employee_key,
    date_trunc('month', entry_date)::DATE AS report_month,
    client_id AS client_key, office_id AS office_key, count(*) AS entries,
    coalesce(sum(hours) FILTER (is_billable), 0)::DOUBLE AS billable_hours,
    coalesce(sum(hours), 0)::DOUBLE AS total_hours,
    coalesce(sum(hours::DECIMAL(19, 2) * hourly_rate_usd) FILTER (is_billable), 0)::DOUBLE AS revenue_usd
FROM credited LEFT JOIN (SELECT DISTINCT * FROM src_projects) USING (project_id)
GROUP BY ALL
