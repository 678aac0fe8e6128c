WITH billed AS (
    SELECT *, median(hourly_rate_usd::DECIMAL(18, 4))
        OVER (PARTITION BY employee_id, year(entry_date)) AS median_rate
    FROM (SELECT DISTINCT * FROM src_timesheet_entries)
    WHERE is_approved AND is_billable AND employee_id IS NOT NULL AND entry_date IS NOT NULL
)
SELECT entry_id, employee_id, hourly_rate_usd::DOUBLE AS hourly_rate_usd,
    median_rate::DOUBLE AS median_rate_usd
FROM billed
WHERE median_rate > 0
    AND (billed.hourly_rate_usd > 3 * median_rate OR 3 * billed.hourly_rate_usd < median_rate)
