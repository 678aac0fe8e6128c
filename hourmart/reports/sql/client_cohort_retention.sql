WITH work AS (
    SELECT e.*, p.* EXCLUDE (project_id), v.* EXCLUDE (employee_id)
    FROM src_timesheet_entries e
    JOIN src_projects p ON p.project_id = e.project_id
    JOIN src_employees v ON v.employee_id = e.employee_id
        AND v.valid_from::DATE <= e.entry_date
        AND e.entry_date < coalesce(v.valid_to::DATE, DATE '9999-12-31')
    WHERE e.is_approved
), billed AS (
    SELECT *, min(date_trunc('quarter', entry_date)::DATE) OVER (PARTITION BY client_id) AS cohort_start
    FROM work WHERE is_billable AND client_id IS NOT NULL
), cohorts AS (
    SELECT cohort_start, count(DISTINCT client_id) AS size FROM billed GROUP BY ALL
)
SELECT cohort_start, date_diff('quarter', cohort_start, entry_date)::INT AS quarters_since,
    count(DISTINCT client_id) AS active_clients, count(DISTINCT client_id) / min(size) AS retention,
    coalesce(sum(hours::DECIMAL(19, 2) * hourly_rate_usd) FILTER (is_billable), 0)::DOUBLE AS revenue_usd
FROM billed JOIN cohorts USING (cohort_start) GROUP BY ALL
