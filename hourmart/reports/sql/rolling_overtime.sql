SELECT DISTINCT employee_id, entry_date, (sum(hours) OVER week)::DOUBLE AS week_hours,
    count(DISTINCT entry_date) OVER week AS days_worked
FROM (SELECT DISTINCT * FROM src_timesheet_entries)
WHERE is_approved AND employee_id IS NOT NULL AND entry_date IS NOT NULL
WINDOW week AS (PARTITION BY employee_id ORDER BY entry_date RANGE INTERVAL 6 DAY PRECEDING)
QUALIFY week_hours > 60
