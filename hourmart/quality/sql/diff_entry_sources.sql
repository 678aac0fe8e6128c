SELECT project_id, employee_id, entry_date, hours::DOUBLE AS hours,
    hourly_rate_usd::DOUBLE AS hourly_rate_usd, is_billable, is_approved,
    count(*) FILTER (entry_id IS NULL) AS legacy_rows, count(DISTINCT entry_id) AS star_rows
FROM (
    SELECT entry_id, project_id, employee_id, entry_date, hours, hourly_rate_usd, is_billable,
        is_approved
    FROM src_timesheet_entries
    UNION ALL
    SELECT NULL, projectid, employeeid, entrydate, hours, hourlyrate,
        if(isbillable IN (0, 1), isbillable = 1, NULL), if(isapproved IN (0, 1), isapproved = 1, NULL)
    FROM timesheet_entries
)
GROUP BY ALL HAVING legacy_rows <> star_rows
