WITH grid AS (
    SELECT office_id, unnest(generate_series(DATE '2023-01-01', DATE '2025-06-30',
        INTERVAL 1 DAY))::DATE AS backlog_date
    FROM (SELECT DISTINCT office_id FROM src_projects)
), entries AS (
    SELECT office_id, hours, created_at::DATE AS since,
        if(is_approved, approved_at::DATE, DATE '9999-12-31') AS until
    FROM (SELECT DISTINCT * FROM src_timesheet_entries)
    JOIN (SELECT DISTINCT * FROM src_projects) USING (project_id)
)
SELECT g.office_id, backlog_date, count(since) AS waiting_entries,
    coalesce(sum(hours), 0)::DOUBLE AS waiting_hours
FROM grid g LEFT JOIN entries e
    ON e.office_id IS NOT DISTINCT FROM g.office_id AND since <= backlog_date AND backlog_date < until
GROUP BY ALL
