WITH last_changes AS (
    SELECT * FROM entry_changes
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY change_id DESC) = 1
), merged AS (
    SELECT DISTINCT *, NULL::BIGINT AS last_change_id FROM src_timesheet_entries
    WHERE entry_id NOT IN (SELECT entry_id FROM entry_changes)
    UNION ALL
    SELECT * EXCLUDE (change_id, change_type, changed_at), change_id FROM last_changes
    WHERE change_type <> 'delete'
), sides AS (
    SELECT side, project_id, date_trunc('month', entry_date)::DATE AS report_month,
        coalesce(sum(hours), 0) AS hours,
        coalesce(sum(hours::DECIMAL(19, 2) * hourly_rate_usd) FILTER (is_billable), 0) AS revenue
    FROM (
        SELECT DISTINCT 'before' AS side, * FROM src_timesheet_entries
        UNION ALL BY NAME SELECT 'after' AS side, * FROM merged
    )
    WHERE is_approved GROUP BY ALL
), compared AS (
    SELECT project_id, report_month,
        sum(if(side = 'before', hours, 0)) AS hours_before,
        sum(if(side = 'after', hours, 0)) AS hours_after,
        sum(if(side = 'before', revenue, 0)) AS revenue_before_usd,
        sum(if(side = 'after', revenue, 0)) AS revenue_after_usd
    FROM sides GROUP BY ALL
    HAVING hours_before <> hours_after OR revenue_before_usd <> revenue_after_usd
)
SELECT project_id, report_month, COLUMNS('before|after')::DOUBLE FROM compared
