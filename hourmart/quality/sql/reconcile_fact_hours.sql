WITH counted AS (
    SELECT *, (SELECT count(*) FROM src_projects WHERE project_id = e.project_id) AS p,
        (SELECT count(*) FROM src_employees v WHERE v.employee_id = e.employee_id
        AND v.valid_from::DATE <= e.entry_date
        AND e.entry_date < coalesce(v.valid_to::DATE, DATE '9999-12-31')) AS v
    FROM src_timesheet_entries e
)
SELECT date_trunc('month', entry_date)::DATE AS report_month,
    coalesce(sum(hours), 0)::DOUBLE AS source_hours,
    coalesce(sum(hours) FILTER (is_approved IS NOT TRUE), 0)::DOUBLE AS unapproved_hours,
    coalesce(sum(hours) FILTER (is_approved AND p = 0), 0)::DOUBLE AS unknown_project_hours,
    coalesce(sum(hours) FILTER (is_approved AND p > 0 AND v = 0), 0)::DOUBLE AS no_version_hours,
    coalesce(sum(hours * (p * v - 1)) FILTER (is_approved AND p * v > 1), 0)::DOUBLE AS multiplied_hours,
    coalesce(sum(hours * (p * v)) FILTER (is_approved), 0)::DOUBLE AS fact_hours
FROM counted GROUP BY ALL
