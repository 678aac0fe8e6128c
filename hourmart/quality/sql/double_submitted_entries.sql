SELECT entry_id, min(entry_id) OVER alike AS original_entry_id, count(*) OVER alike AS group_size,
    coalesce(if(is_billable, hours::DECIMAL(19, 2) * hourly_rate_usd, 0), 0)::DOUBLE
        AS revenue_at_risk_usd
FROM (SELECT DISTINCT * FROM src_timesheet_entries)
WHERE is_approved
WINDOW alike AS (PARTITION BY project_id, employee_id, entry_date, hours, is_billable, hourly_rate_usd)
QUALIFY entry_id <> original_entry_id
