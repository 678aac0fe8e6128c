WITH work AS (
    SELECT e.*, p.* EXCLUDE (project_id), v.* EXCLUDE (employee_id)
    FROM src_timesheet_entries e
    JOIN src_projects p ON p.project_id = e.project_id
    JOIN src_employees v ON v.employee_id = e.employee_id
        AND v.valid_from::DATE <= e.entry_date
        AND e.entry_date < coalesce(v.valid_to::DATE, DATE '9999-12-31')
    WHERE e.is_approved
), earned AS (
    SELECT client_id, date_trunc('month', entry_date)::DATE AS report_month,
        coalesce(sum(hours::DECIMAL(19, 2) * hourly_rate_usd) FILTER (is_billable), 0) AS revenue
    FROM work WHERE client_id IS NOT NULL AND year(entry_date) BETWEEN 2020 AND 2030
    GROUP BY ALL
), series AS (
    SELECT client_id, report_month, coalesce(revenue, 0) AS revenue
    FROM (
        SELECT client_id, unnest(generate_series(min(report_month), max(report_month),
            INTERVAL 1 MONTH))::DATE AS report_month
        FROM earned GROUP BY client_id
    ) LEFT JOIN earned USING (client_id, report_month)
)
SELECT client_id, report_month, revenue::DOUBLE AS revenue_usd,
    (lag(revenue) OVER client)::DOUBLE AS previous_month_usd,
    (lag(revenue, 12) OVER client)::DOUBLE AS previous_year_usd,
    (sum(revenue) OVER (client ROWS 11 PRECEDING))::DOUBLE AS trailing_year_usd
FROM series
WINDOW client AS (PARTITION BY client_id ORDER BY report_month)
