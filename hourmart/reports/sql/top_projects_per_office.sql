WITH work AS (
    SELECT e.*, p.* EXCLUDE (project_id), v.* EXCLUDE (employee_id)
    FROM src_timesheet_entries e
    JOIN src_projects p ON p.project_id = e.project_id
    JOIN src_employees v ON v.employee_id = e.employee_id
        AND v.valid_from::DATE <= e.entry_date
        AND e.entry_date < coalesce(v.valid_to::DATE, DATE '9999-12-31')
    WHERE e.is_approved
), earned AS (
    SELECT office_id, date_trunc('quarter', entry_date)::DATE AS quarter_start, project_id,
        coalesce(sum(hours::DECIMAL(19, 2) * hourly_rate_usd) FILTER (is_billable), 0) AS revenue
    FROM work GROUP BY ALL
)
SELECT office_id, quarter_start,
    (row_number() OVER (office ORDER BY revenue DESC, project_id))::INT AS place, project_id,
    revenue::DOUBLE AS revenue_usd, revenue / nullif(sum(revenue) OVER office, 0) AS office_share
FROM earned
WINDOW office AS (PARTITION BY office_id, quarter_start)
QUALIFY place <= 5
