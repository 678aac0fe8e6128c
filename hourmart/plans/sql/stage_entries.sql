SELECT * REPLACE (hours::DOUBLE AS hours, hourly_rate::DOUBLE AS hourly_rate)
FROM timesheet_entries e(project_id, employee_id, entry_date, hours, hourly_rate, is_billable,
    is_approved)
