WITH plans AS (
    SELECT DISTINCT project_id, (coalesce(budget_usd, 0)::DECIMAL(38, 2) * 100)::HUGEINT AS cents,
        start_date, planned_end_date, planned_end_date - start_date + 1 AS all_days
    FROM src_projects WHERE planned_end_date >= start_date
), days AS (
    SELECT *, unnest(generate_series(greatest(start_date, DATE '2020-01-01'),
        least(planned_end_date, DATE '2030-12-31'), INTERVAL 1 DAY))::DATE AS day
    FROM plans
), months AS (
    SELECT project_id, cents, all_days, date_trunc('month', day)::DATE AS report_month,
        count(*) AS planned, max(day - start_date) + 1 AS elapsed
    FROM days GROUP BY ALL
)
SELECT project_id, report_month, planned::INT AS planned_days,
    sign(cents) * ((2 * abs(cents) * elapsed + all_days) // (2 * all_days)
        - (2 * abs(cents) * (elapsed - planned) + all_days) // (2 * all_days)) / 100 AS planned_usd
FROM months
