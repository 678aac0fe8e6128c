WITH employment AS (
    SELECT employee_id, min(hire_date) AS hired, max(termination_date) AS terminated
    FROM src_employees WHERE employee_id IS NOT NULL GROUP BY ALL
), due AS (
    SELECT employee_id, monday::DATE AS week_start
    FROM employment
    JOIN generate_series(DATE '2023-01-02', DATE '2025-06-23', INTERVAL 7 DAY) t(monday)
        ON hired <= monday AND monday::DATE + 4 <= coalesce(terminated, DATE '9999-12-31')
), missing AS (
    SELECT *, week_start - 7 * (row_number() OVER (
        PARTITION BY employee_id ORDER BY week_start))::INT AS run
    FROM due WHERE NOT EXISTS (
        FROM src_timesheet_entries e
        WHERE e.employee_id = due.employee_id AND entry_date BETWEEN week_start AND week_start + 6)
)
SELECT employee_id, week_start,
    (row_number() OVER (PARTITION BY employee_id, run ORDER BY week_start))::INT AS weeks_running
FROM missing
