WITH work AS (
    SELECT e.*, p.* EXCLUDE (project_id), v.* EXCLUDE (employee_id)
    FROM src_timesheet_entries e
    JOIN src_projects p ON p.project_id = e.project_id
    JOIN src_employees v ON v.employee_id = e.employee_id
        AND v.valid_from::DATE <= e.entry_date
        AND e.entry_date < coalesce(v.valid_to::DATE, DATE '9999-12-31')
    WHERE e.is_approved
), today AS (
    SELECT * FROM src_employees
    QUALIFY row_number() OVER (
        PARTITION BY employee_id ORDER BY valid_from DESC NULLS LAST, employee_version_id DESC) = 1
)
SELECT project_manager_id, year(entry_date)::INT AS year, today.full_name AS manager_name,
    count(DISTINCT project_id) AS projects, count(DISTINCT client_id) AS client_count,
    count(DISTINCT work.employee_id) AS people,
    coalesce(sum(hours) FILTER (is_billable), 0)::DOUBLE AS billable_hours,
    coalesce(sum(hours), 0)::DOUBLE AS total_hours,
    coalesce(sum(hours::DECIMAL(19, 2) * hourly_rate_usd) FILTER (is_billable), 0)::DOUBLE AS revenue_usd
FROM work LEFT JOIN today ON today.employee_id = project_manager_id
GROUP BY ALL
