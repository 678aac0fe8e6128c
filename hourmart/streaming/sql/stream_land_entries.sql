SELECT DISTINCT * REPLACE (hours::DOUBLE AS hours, hourly_rate_usd::DOUBLE AS hourly_rate_usd),
    CASE WHEN is_approved IS NOT TRUE THEN 'pending'
        WHEN project_id IS NULL OR employee_id IS NULL OR entry_date IS NULL THEN 'quarantine'
        ELSE 'staged' END AS destination
FROM src_timesheet_entries
