SELECT p.project_id, min(entry_date) AS first_work_date, max(entry_date) AS last_work_date,
    count(DISTINCT employee_id) AS people, coalesce(sum(hours), 0)::DOUBLE AS total_hours,
    CASE WHEN actual_end_date IS NOT NULL THEN actual_end_date - planned_end_date
        WHEN planned_end_date IS NOT NULL THEN greatest(DATE '2025-06-30' - planned_end_date, 0)
        END::INT AS slip_days,
    coalesce(status = 'Active' AND DATE '2025-06-30' - coalesce(max(entry_date), start_date) > 90,
        false) AS dormant
FROM (SELECT DISTINCT * FROM src_projects) p
LEFT JOIN src_timesheet_entries e
    ON e.project_id = p.project_id AND is_approved AND entry_date <= DATE '2025-06-30'
GROUP BY p.project_id, status, start_date, planned_end_date, actual_end_date
