WITH kept AS (
    SELECT * FROM src_employees WHERE employee_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id, valid_from::DATE
        ORDER BY valid_from DESC, employee_version_id DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY valid_from)
        - row_number() OVER (PARTITION BY employee_id, department, role, team_code
            ORDER BY valid_from) AS run
    FROM kept
), periods AS (
    SELECT employee_id, department, role, team_code, run,
        first(employee_version_id ORDER BY valid_from) AS employee_key,
        min(valid_from)::DATE AS start_date, last(valid_to ORDER BY valid_from)::DATE AS last_end,
        count(*) AS versions
    FROM runs GROUP BY ALL
)
SELECT employee_key, employee_id, department, role, team_code, start_date,
    coalesce(lead(start_date) OVER (PARTITION BY employee_id ORDER BY start_date),
        if(last_end < start_date, start_date, last_end)) AS end_date,
    versions
FROM periods
