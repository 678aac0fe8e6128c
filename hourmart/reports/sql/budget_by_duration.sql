WITH plans AS (
    SELECT DISTINCT project_id, coalesce(budget_usd, 0) AS budget, start_date AS starts,
        planned_end_date AS ends
    FROM src_projects
)
SELECT project_id, budget::DOUBLE AS budget_usd,
    (date_diff('month', starts, ends) - (day(ends) < day(starts)
        AND NOT (ends = last_day(ends) AND starts = last_day(starts)))::INT)::INT AS duration_months,
    budget / nullif(duration_months, 0) AS monthly_budget_usd,
    round(budget / 12, 6) AS flat_monthly_budget_usd
FROM plans
