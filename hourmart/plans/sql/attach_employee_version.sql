SELECT e.* REPLACE (hours::DOUBLE AS hours, hourly_rate_usd::DOUBLE AS hourly_rate_usd),
    v.employee_version_id AS employee_key
FROM src_timesheet_entries e
JOIN src_employees v ON v.employee_id = e.employee_id
        AND v.valid_from::DATE <= e.entry_date
        AND e.entry_date < coalesce(v.valid_to::DATE, DATE '9999-12-31')
WHERE is_approved
