WITH delays AS (
    SELECT date_trunc('month', entry_date)::DATE AS report_month,
        greatest(date_diff('month', entry_date, approved_at), 0)::INT AS months_late,
        coalesce(sum(hours::DECIMAL(19, 2) * hourly_rate_usd) FILTER (is_billable), 0) AS revenue
    FROM src_timesheet_entries
    WHERE is_approved AND entry_date IS NOT NULL AND approved_at IS NOT NULL
    GROUP BY ALL
)
SELECT report_month, months_late, revenue::DOUBLE AS revenue_usd,
    (sum(revenue) OVER (PARTITION BY report_month ORDER BY months_late))::DOUBLE
        AS cumulative_revenue_usd,
    cumulative_revenue_usd / nullif(sum(revenue) OVER (PARTITION BY report_month), 0) AS share_known
FROM delays
