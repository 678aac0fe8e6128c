SELECT employee_id, entry_date, sum(hours)::DOUBLE AS total_daily_hours
FROM src_timesheet_entries WHERE is_approved
GROUP BY ALL HAVING sum(hours) > 24
