WITH marked AS (
    SELECT *, count(*) OVER (PARTITION BY employee_id, project_id ORDER BY entry_date
        RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) = 0 AS opens
    FROM src_timesheet_entries
    WHERE is_approved AND employee_id IS NOT NULL AND project_id IS NOT NULL AND entry_date IS NOT NULL
), assigned AS (
    SELECT *, max(entry_date) FILTER (opens)
        OVER (PARTITION BY employee_id, project_id ORDER BY entry_date) AS first_date
    FROM marked
)
SELECT employee_id, project_id, first_date, max(entry_date) AS last_date,
    count(DISTINCT entry_date) AS work_days, coalesce(sum(hours), 0)::DOUBLE AS total_hours
FROM assigned GROUP BY ALL
