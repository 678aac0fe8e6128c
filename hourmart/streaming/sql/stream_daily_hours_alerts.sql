SELECT employee_id, entry_date, sum(hours)::DOUBLE AS total_daily_hours, count(*) AS entries
FROM (SELECT DISTINCT * FROM src_timesheet_entries)
WHERE is_approved AND employee_id IS NOT NULL AND entry_date IS NOT NULL
GROUP BY ALL HAVING total_daily_hours > 24
