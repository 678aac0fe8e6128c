WITH ranges AS (
    SELECT DISTINCT employee_version_id, employee_id, valid_from::DATE AS starts,
        coalesce(valid_to::DATE, DATE '9999-12-31') AS ends
    FROM src_employees WHERE employee_id IS NOT NULL
), ordered AS (
    SELECT *, max(ends) OVER (PARTITION BY employee_id ORDER BY starts, employee_version_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM ranges WHERE starts < ends
)
SELECT employee_version_id, employee_id, 'gap' AS issue, reach AS from_date,
    (starts - reach)::INT AS days
FROM ordered WHERE starts > reach
UNION ALL
SELECT employee_version_id, employee_id, 'overlap', starts, (least(reach, ends) - starts)::INT
FROM ordered WHERE starts < reach
UNION ALL
SELECT employee_version_id, employee_id, 'no_start', NULL, NULL FROM ranges WHERE starts IS NULL
UNION ALL
SELECT employee_version_id, employee_id, 'inverted', NULL, NULL FROM ranges WHERE ends < starts
