WITH assessed AS (
    SELECT *, closeddate >= date_trunc('month', entrydate) - INTERVAL 3 MONTH AS by_month,
        closeddate::TIMESTAMP >= TIMESTAMP '2024-10-15 12:00:00' AS by_clock
    FROM timesheet_entries JOIN projects USING (projectid)
    WHERE status = 'Closed' AND isapproved = 1 AND entrydate BETWEEN '2023-01-01' AND '2025-06-30'
)
SELECT strftime(entrydate, '%Y%m')::INT AS snapshot_month, projectid AS project_id,
    if(by_month, 'month', 'clock') AS kept_by, coalesce(sum(hours), 0)::DOUBLE AS total_hours,
    coalesce(sum(hours::DECIMAL(19, 2) * hourlyrate), 0)::DOUBLE AS revenue_usd
FROM assessed WHERE by_month <> by_clock GROUP BY ALL
