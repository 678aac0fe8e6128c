WITH employment AS (
    SELECT employee_id, min(hire_date) AS hired, max(termination_date) AS terminated
    FROM src_employees WHERE employee_id IS NOT NULL GROUP BY ALL
)
SELECT DISTINCT entry_id, project_id, employee_id, entry_date,
    coalesce(entry_date < start_date, false) AS before_project,
    coalesce(entry_date > actual_end_date, false) AS after_project,
    coalesce(entry_date < hired, false) AS before_hire,
    coalesce(entry_date > terminated, false) AS after_termination
FROM src_timesheet_entries
LEFT JOIN src_projects USING (project_id)
LEFT JOIN employment USING (employee_id)
WHERE is_approved AND (before_project OR after_project OR before_hire OR after_termination)
