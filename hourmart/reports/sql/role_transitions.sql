WITH kept AS (
    SELECT employee_id, role, valid_from::DATE AS day FROM src_employees
    WHERE employee_id IS NOT NULL AND valid_from IS NOT NULL AND role IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, day ORDER BY valid_from DESC, employee_version_id DESC) = 1
), spells AS (
    FROM kept QUALIFY role IS DISTINCT FROM lag(role) OVER (PARTITION BY employee_id ORDER BY day)
), moves AS (
    SELECT employee_id, role AS from_role, lead(role) OVER career AS to_role,
        lead(day) OVER career - day AS days
    FROM spells WINDOW career AS (PARTITION BY employee_id ORDER BY day)
)
SELECT from_role, to_role, count(*) AS moves, count(DISTINCT employee_id) AS people,
    avg(days) AS mean_days_in_role
FROM moves WHERE to_role IS NOT NULL GROUP BY ALL
