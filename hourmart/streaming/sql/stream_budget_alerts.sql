WITH earned AS (
    SELECT project_id, project_manager_id, budget_usd::DECIMAL(38, 2) AS budget,
        coalesce(sum(hours::DECIMAL(19, 2) * hourly_rate_usd) FILTER (is_billable), 0) AS revenue
    FROM (SELECT DISTINCT * FROM src_timesheet_entries)
    JOIN (SELECT DISTINCT * FROM src_projects) USING (project_id)
    WHERE is_approved AND budget_usd > 0 GROUP BY ALL
)
SELECT project_id, project_manager_id, budget::DOUBLE AS budget_usd, revenue::DOUBLE AS revenue_usd,
    if(revenue > budget, 'over', 'near') AS alert
FROM earned WHERE 5 * revenue >= 4 * budget
