WITH monthly_hours AS (
    SELECT (year(entrydate) * 100 + month(entrydate))::INT AS snapshot_month,
        projectid AS project_id, employeeid AS employee_id,
        sum(if(isbillable = 1, hours, 0)) AS billable_hours,
        sum(if(isbillable = 0, hours, 0)) AS non_billable_hours,
        sum(hours::DECIMAL(19, 2) * hourlyrate) AS revenue_usd
    FROM timesheet_entries
    WHERE isapproved = 1
    GROUP BY ALL
)
SELECT employee_id, snapshot_month, project_id,
    billable_hours::DOUBLE AS billable_hours, non_billable_hours::DOUBLE AS non_billable_hours,
    revenue_usd::DOUBLE AS revenue_usd, department, role
FROM monthly_hours LEFT JOIN employees ON employeeid = employee_id AND isactive = 1
WHERE snapshot_month = 202410
