WITH in_force AS (
    SELECT project_id, date_trunc('month', budget_month)::DATE AS report_month, allocated_usd AS amount
    FROM src_budget_allocations WHERE project_id IS NOT NULL AND budget_month IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project_id, report_month ORDER BY allocation_id DESC) = 1
), earned AS (
    SELECT project_id, date_trunc('month', entry_date)::DATE AS report_month,
        coalesce(sum(hours::DECIMAL(19, 2) * hourly_rate_usd) FILTER (is_billable), 0) AS revenue
    FROM src_timesheet_entries WHERE is_approved AND project_id IS NOT NULL AND entry_date IS NOT NULL
    GROUP BY ALL
)
SELECT project_id, report_month, amount::DOUBLE AS allocated_usd,
    coalesce(revenue, 0)::DOUBLE AS revenue_usd,
    (coalesce(revenue, 0) - coalesce(amount, 0))::DOUBLE AS variance_usd
FROM in_force FULL JOIN earned USING (project_id, report_month)
