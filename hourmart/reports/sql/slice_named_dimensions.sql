WITH work AS (
    SELECT e.*, if(year(entry_date) BETWEEN 2020 AND 2030, entry_date, NULL) AS calendar_day
    FROM src_timesheet_entries e
    JOIN src_employees v ON v.employee_id = e.employee_id
        AND v.valid_from::DATE <= e.entry_date
        AND e.entry_date < coalesce(v.valid_to::DATE, DATE '9999-12-31')
    WHERE e.is_approved
)
SELECT year(calendar_day)::INT AS year, 'Q' || quarter(calendar_day) AS quarter_name,
    client_id AS client_key, client_name, office_id AS office_key, office_name,
    coalesce(sum(hours) FILTER (is_billable), 0)::DOUBLE AS billable_hours,
    coalesce(sum(hours) FILTER (NOT is_billable), 0)::DOUBLE AS non_billable_hours,
    coalesce(sum(hours), 0)::DOUBLE AS total_hours,
    coalesce(sum(hours::DECIMAL(19, 2) * hourly_rate_usd) FILTER (is_billable), 0)::DOUBLE
        AS revenue_usd
FROM work
JOIN src_projects USING (project_id)
LEFT JOIN src_clients USING (client_id)
LEFT JOIN src_offices USING (office_id)
GROUP BY ALL
