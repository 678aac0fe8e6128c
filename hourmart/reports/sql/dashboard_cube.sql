WITH work AS (
    SELECT e.*, p.* EXCLUDE (project_id), v.* EXCLUDE (employee_id)
    FROM src_timesheet_entries e
    JOIN src_projects p ON p.project_id = e.project_id
    JOIN src_employees v ON v.employee_id = e.employee_id
        AND v.valid_from::DATE <= e.entry_date
        AND e.entry_date < coalesce(v.valid_to::DATE, DATE '9999-12-31')
    WHERE e.is_approved
)
SELECT grouping(client_id, project_manager_id, office_id, report_month)::INT AS rolled_up,
    client_id, project_manager_id, office_id, report_month,
    coalesce(sum(hours) FILTER (is_billable), 0)::DOUBLE AS billable_hours,
    coalesce(sum(hours) FILTER (NOT is_billable), 0)::DOUBLE AS non_billable_hours,
    coalesce(sum(hours), 0)::DOUBLE AS total_hours,
    coalesce(sum(hours::DECIMAL(19, 2) * hourly_rate_usd) FILTER (is_billable), 0)::DOUBLE AS revenue_usd
FROM (SELECT *, date_trunc('month', entry_date)::DATE AS report_month FROM work)
GROUP BY CUBE (client_id, project_manager_id, office_id, report_month)
HAVING count(*) > 0
