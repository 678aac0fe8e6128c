WITH marked AS (
    SELECT *, count(*) OVER (PARTITION BY employee_id ORDER BY epoch_us(created_at)
        RANGE BETWEEN 1800000000 PRECEDING AND 1 PRECEDING) = 0 AS opens
    FROM (SELECT DISTINCT * FROM src_timesheet_entries)
    WHERE employee_id IS NOT NULL AND created_at IS NOT NULL
), assigned AS (
    SELECT *, max(created_at) FILTER (opens)
        OVER (PARTITION BY employee_id ORDER BY created_at) AS session_start
    FROM marked
)
SELECT employee_id, session_start, max(created_at) AS session_end, count(*) AS entries,
    coalesce(sum(hours), 0)::DOUBLE AS total_hours, min(entry_date) AS oldest_work_date
FROM assigned GROUP BY ALL
