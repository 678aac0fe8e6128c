WITH earned AS (
    SELECT project_id, date_trunc('month', entry_date)::DATE AS report_month,
        coalesce(budget_usd, 0) AS budget,
        coalesce(sum(hours::DECIMAL(19, 2) * hourly_rate_usd) FILTER (is_billable), 0) AS revenue
    FROM src_timesheet_entries JOIN (SELECT DISTINCT * FROM src_projects) USING (project_id)
    WHERE is_approved AND entry_date IS NOT NULL GROUP BY ALL
), running AS (
    SELECT *, sum(revenue) OVER (PARTITION BY project_id ORDER BY report_month) AS used FROM earned
)
SELECT project_id, report_month, revenue::DOUBLE AS revenue_usd,
    used::DOUBLE AS cumulative_revenue_usd, (budget - used)::DOUBLE AS remaining_usd,
    if(budget > 0, used / budget, NULL) AS burn_share,
    report_month IS NOT DISTINCT FROM min(report_month) FILTER (budget > 0 AND used > budget)
        OVER (PARTITION BY project_id) AS first_overrun
FROM running
