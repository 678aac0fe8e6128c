WITH work AS (
    SELECT e.*, p.* EXCLUDE (project_id), v.* EXCLUDE (employee_id)
    FROM src_timesheet_entries e
    JOIN src_projects p ON p.project_id = e.project_id
    JOIN src_employees v ON v.employee_id = e.employee_id
        AND v.valid_from::DATE <= e.entry_date
        AND e.entry_date < coalesce(v.valid_to::DATE, DATE '9999-12-31')
    WHERE e.is_approved
), quarters AS (
    SELECT industry, region_name, year(entry_date)::INT AS year, quarter(entry_date) AS q,
        coalesce(sum(hours::DECIMAL(19, 2) * hourly_rate_usd) FILTER (is_billable), 0) AS revenue
    FROM work LEFT JOIN src_clients USING (client_id) LEFT JOIN src_offices USING (office_id)
    GROUP BY ALL
)
SELECT industry, region_name, year,
    sum(if(q = 1, revenue, 0))::DOUBLE AS q1_usd, sum(if(q = 2, revenue, 0))::DOUBLE AS q2_usd,
    sum(if(q = 3, revenue, 0))::DOUBLE AS q3_usd, sum(if(q = 4, revenue, 0))::DOUBLE AS q4_usd,
    sum(revenue)::DOUBLE AS year_usd
FROM quarters GROUP BY ALL
