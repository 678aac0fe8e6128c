WITH work AS (
    SELECT e.*, p.* EXCLUDE (project_id), v.* EXCLUDE (employee_id)
    FROM src_timesheet_entries e
    JOIN src_projects p ON p.project_id = e.project_id
    JOIN src_employees v ON v.employee_id = e.employee_id
        AND v.valid_from::DATE <= e.entry_date
        AND e.entry_date < coalesce(v.valid_to::DATE, DATE '9999-12-31')
    WHERE e.is_approved
), quarters AS (
    -- Hours in hundredths and revenue in ten-thousandths, so that all arithmetic is on integers.
    SELECT role, date_trunc('quarter', entry_date)::DATE AS quarter_start,
        sum((hours * 100)::HUGEINT) AS h,
        sum((hours * 100)::HUGEINT * (hourly_rate_usd * 100)::HUGEINT) AS r
    FROM work WHERE is_billable AND hours IS NOT NULL AND hourly_rate_usd IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT q.*, q.r - p.r AS change,
        sign((q.h - p.h) * p.r) * sign(p.h)
            * ((abs((q.h - p.h) * p.r) + 50 * abs(p.h)) // (100 * abs(p.h))) AS volume_cents
    FROM quarters q
    LEFT JOIN quarters p ON p.role IS NOT DISTINCT FROM q.role AND p.h <> 0
        AND p.quarter_start = q.quarter_start - INTERVAL 3 MONTH
)
SELECT role, quarter_start, h / 100 AS priced_hours, r / 10000 AS revenue_usd,
    change / 10000 AS change_usd, volume_cents / 100 AS volume_effect_usd,
    (change - volume_cents * 100) / 10000 AS rate_effect_usd
FROM compared
