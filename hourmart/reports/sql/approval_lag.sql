WITH lags AS (
    SELECT project_manager_id,
        list_sort(list(date_diff('microsecond', created_at, approved_at) / 3600e6)) AS lags
    FROM (SELECT DISTINCT * FROM src_timesheet_entries)
    JOIN (SELECT DISTINCT * FROM src_projects) USING (project_id)
    WHERE is_approved AND approved_at >= created_at GROUP BY ALL
)
SELECT project_manager_id, len(lags) AS entries, list_avg(lags) AS mean_lag_hours,
    lags[(len(lags) + 1) // 2] AS median_lag_hours, lags[(9 * len(lags) + 9) // 10] AS p90_lag_hours,
    len([lag FOR lag IN lags IF lag > 168]) AS slow_entries
FROM lags
