WITH month_ends AS (
    SELECT last_day(first_day) AS month_end, last_day(first_day + INTERVAL 1 MONTH) AS next_end
    FROM generate_series(DATE '2022-12-01', DATE '2025-06-01', INTERVAL 1 MONTH) t(first_day)
), governing AS (
    SELECT * FROM src_employees JOIN month_ends
        ON valid_from::DATE <= month_end AND (valid_to IS NULL OR month_end < valid_to::DATE)
    WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, month_end ORDER BY valid_from DESC, employee_version_id DESC) = 1
), members AS (
    FROM governing WHERE (termination_date < month_end) IS NOT TRUE
), compared AS (
    SELECT coalesce(present.month_end, past.next_end) AS month_end,
        coalesce(present.department, past.department) AS department,
        present.employee_id IS NOT NULL AS is_member, past.employee_id IS NOT NULL AS was_member
    FROM members present FULL JOIN members past ON past.employee_id = present.employee_id
        AND past.next_end = present.month_end AND past.department IS NOT DISTINCT FROM present.department
)
SELECT month_end, department, count(*) FILTER (is_member) AS headcount,
    count(*) FILTER (NOT was_member) AS arrivals, count(*) FILTER (NOT is_member) AS departures
FROM compared WHERE month_end BETWEEN '2023-01-31' AND '2025-06-30' GROUP BY ALL
