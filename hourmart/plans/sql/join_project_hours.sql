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
SELECT project_id, snapshot_month, employee_id,
    billable_hours::DOUBLE AS billable_hours, non_billable_hours::DOUBLE AS non_billable_hours,
    revenue_usd::DOUBLE AS revenue_usd,
    project_code, project_name, client_id, pm_user_id, office_id,
    coalesce(budgetusd, 0)::DOUBLE AS budget_usd, status,
    round(coalesce(budgetusd, 0) / 12, 6) AS monthly_budget_usd
FROM monthly_hours
JOIN projects p(project_id, project_code, project_name, client_id, pm_user_id, office_id)
    USING (project_id)
WHERE snapshot_month = 202410
    AND (status IN ('Active', 'OnHold') OR status = 'Closed' AND closeddate >= DATE '2024-07-01')
