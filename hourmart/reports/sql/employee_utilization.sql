WITH employment AS (
    SELECT employee_id, min(hire_date) AS hired, max(termination_date) AS terminated
    FROM src_employees WHERE employee_id IS NOT NULL GROUP BY ALL
), capacity AS (
    SELECT employee_id, date_trunc('month', day)::DATE AS report_month, 8e0 * count(*) AS capacity_hours
    FROM employment
    JOIN generate_series(DATE '2023-01-01', DATE '2025-06-30', INTERVAL 1 DAY) t(day)
        ON day BETWEEN hired AND coalesce(terminated, DATE '9999-12-31')
    WHERE isodow(day) <= 5 GROUP BY ALL
)
SELECT c.employee_id, report_month, capacity_hours, coalesce(sum(hours), 0)::DOUBLE AS total_hours,
    coalesce(sum(hours) FILTER (is_billable), 0)::DOUBLE AS billable_hours,
    coalesce(sum(hours) FILTER (is_billable), 0) / min(capacity_hours) AS utilization
FROM capacity c LEFT JOIN src_timesheet_entries e
    ON e.employee_id = c.employee_id AND is_approved AND date_trunc('month', entry_date)::DATE = report_month
GROUP BY ALL
