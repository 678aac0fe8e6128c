WITH last_changes AS (
    SELECT * FROM entry_changes
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY change_id DESC) = 1
), merged AS (
    SELECT DISTINCT *, NULL::BIGINT AS last_change_id FROM src_timesheet_entries
    WHERE entry_id NOT IN (SELECT entry_id FROM entry_changes)
    UNION ALL
    SELECT * EXCLUDE (change_id, change_type, changed_at), change_id FROM last_changes
    WHERE change_type <> 'delete'
)
SELECT project_id, date_trunc('month', entry_date)::DATE AS report_month, count(*) AS entries,
    coalesce(sum(hours) FILTER (is_billable), 0)::DOUBLE AS billable_hours,
    coalesce(sum(hours), 0)::DOUBLE AS total_hours,
    coalesce(sum(hours::DECIMAL(19, 2) * hourly_rate_usd) FILTER (is_billable), 0)::DOUBLE AS revenue_usd
FROM merged WHERE is_approved GROUP BY ALL
