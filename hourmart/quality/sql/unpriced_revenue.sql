WITH billed AS (
    SELECT DISTINCT * FROM src_timesheet_entries
    WHERE is_approved AND is_billable
        AND project_id IS NOT NULL AND employee_id IS NOT NULL AND entry_date IS NOT NULL
)
SELECT e.entry_id, d.entry_id AS donor_entry_id, d.hourly_rate_usd::DOUBLE AS assumed_rate_usd,
    (e.hours::DECIMAL(19, 2) * d.hourly_rate_usd)::DOUBLE AS missed_revenue_usd
FROM billed e
LEFT JOIN billed d ON d.project_id = e.project_id AND d.employee_id = e.employee_id
    AND d.entry_date <= e.entry_date AND d.hourly_rate_usd IS NOT NULL
WHERE e.hourly_rate_usd IS NULL
QUALIFY row_number() OVER (PARTITION BY e.entry_id ORDER BY d.entry_date DESC, d.entry_id DESC) = 1
