WITH monthly_hours AS (
    SELECT (year(entrydate) * 100 + month(entrydate))::INT AS snapshot_month,
        projectid AS project_id, employeeid AS employee_id,
        sum(if(isbillable = 1, hours, 0)) AS billable_hours,
        sum(if(isbillable = 0, hours, 0)) AS non_billable_hours,
        sum(hours::DECIMAL(19, 2) * hourlyrate) AS revenue_usd
    FROM timesheet_entries
    WHERE isapproved = 1
    GROUP BY ALL
), work AS (
    SELECT e.*, p.* EXCLUDE (project_id), v.* EXCLUDE (employee_id)
    FROM src_timesheet_entries e
    JOIN src_projects p ON p.project_id = e.project_id
    JOIN src_employees v ON v.employee_id = e.employee_id
        AND v.valid_from::DATE <= e.entry_date
        AND e.entry_date < coalesce(v.valid_to::DATE, DATE '9999-12-31')
    WHERE e.is_approved
), snapshot AS (
    SELECT project_id, employee_id, coalesce(billable_hours, 0) AS hours,
        coalesce(revenue_usd, 0) AS revenue
    FROM monthly_hours JOIN projects ON projectid = project_id
    WHERE snapshot_month = 202410
        AND (status IN ('Active', 'OnHold') OR status = 'Closed' AND closeddate >= DATE '2024-07-01')
), star AS (
    SELECT project_id, employee_id, coalesce(sum(hours) FILTER (is_billable), 0) AS hours,
        coalesce(sum(hours::DECIMAL(19, 2) * hourly_rate_usd) FILTER (is_billable), 0) AS revenue
    FROM work WHERE date_trunc('month', entry_date)::DATE = DATE '2024-10-01' GROUP BY ALL
)
SELECT coalesce(a.project_id, b.project_id) AS project_id,
    coalesce(a.employee_id, b.employee_id) AS employee_id,
    a.hours::DOUBLE AS snapshot_hours, b.hours::DOUBLE AS star_hours,
    a.revenue::DOUBLE AS snapshot_revenue_usd, b.revenue::DOUBLE AS star_revenue_usd,
    CASE WHEN b.project_id IS NULL THEN 'snapshot_only' WHEN a.project_id IS NULL THEN 'star_only'
        WHEN a.hours <> b.hours THEN 'hours_differ' WHEN a.revenue <> b.revenue THEN 'revenue_differs'
        ELSE 'equal' END AS verdict
FROM snapshot a FULL JOIN star b ON a.project_id = b.project_id AND a.employee_id = b.employee_id
