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
SELECT * REPLACE (hours::DOUBLE AS hours, hourly_rate_usd::DOUBLE AS hourly_rate_usd) FROM merged
