WITH reported AS (
    SELECT strftime(entrydate, '%Y%m')::INT AS snapshot_month, officeid AS office_id, projectid,
        (coalesce(budgetusd, 0) / 12)::DECIMAL(30, 6) AS budget,
        coalesce(sum(hours::DECIMAL(19, 2) * hourlyrate), 0) AS revenue
    FROM timesheet_entries JOIN projects USING (projectid)
    WHERE isapproved = 1 AND entrydate BETWEEN '2023-01-01' AND '2025-06-30'
        AND (status IN ('Active', 'OnHold') OR status = 'Closed'
            AND closeddate >= date_trunc('month', entrydate) - INTERVAL 3 MONTH)
    GROUP BY ALL
)
SELECT snapshot_month, office_id, count(*) AS projects,
    count(*) FILTER (revenue > budget) AS projects_over, sum(revenue)::DOUBLE AS revenue_usd,
    sum(budget)::DOUBLE AS budget_usd, (sum(revenue) - sum(budget))::DOUBLE AS variance_usd
FROM reported GROUP BY ALL
