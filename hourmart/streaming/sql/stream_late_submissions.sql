WITH spread AS (
    SELECT *, created_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS period_start
    FROM (SELECT DISTINCT * FROM src_timesheet_entries)
    LEFT JOIN (SELECT DISTINCT * FROM src_projects) USING (project_id)
    WHERE created_at IS NOT NULL
)
SELECT office_id, period_start, count(*) AS entries,
    count(*) FILTER (created_at::DATE - entry_date > 7) AS late_entries,
    coalesce(sum(hours), 0)::DOUBLE AS total_hours
FROM spread GROUP BY ALL
