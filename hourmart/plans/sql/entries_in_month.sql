SELECT * REPLACE (hours::DOUBLE AS hours, hourly_rate::DOUBLE AS hourly_rate),
    202410 AS snapshot_month
FROM timesheet_entries e(project_id, employee_id, entry_date, hours, hourly_rate, is_billable,
    is_approved)
WHERE is_approved = 1 AND strftime(entry_date, '%Y%m') = '202410'
