WITH work AS (
    SELECT e.*, p.* EXCLUDE (project_id), v.* EXCLUDE (employee_id)
    FROM src_timesheet_entries e
    JOIN src_projects p ON p.project_id = e.project_id
    JOIN src_employees v ON v.employee_id = e.employee_id
        AND v.valid_from::DATE <= e.entry_date
        AND e.entry_date < coalesce(v.valid_to::DATE, DATE '9999-12-31')
    WHERE e.is_approved
), earned AS (
    SELECT year(entry_date)::INT AS year, client_id,
        coalesce(sum(hours::DECIMAL(19, 2) * hourly_rate_usd) FILTER (is_billable), 0) AS revenue
    FROM work WHERE client_id IS NOT NULL GROUP BY ALL HAVING revenue > 0
)
SELECT year, client_id, revenue::DOUBLE AS revenue_usd, row_number() OVER ranked AS place,
    revenue / sum(revenue) OVER (PARTITION BY year) AS revenue_share,
    sum(revenue) OVER ranked / sum(revenue) OVER (PARTITION BY year) AS cumulative_share
FROM earned
WINDOW ranked AS (PARTITION BY year ORDER BY revenue DESC, client_id)
