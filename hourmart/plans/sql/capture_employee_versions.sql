WITH days AS (
    SELECT copy_date, row_number() OVER in_time AS day_number, lead(copy_date) OVER in_time AS next_day
    FROM (SELECT DISTINCT copy_date FROM employee_copies)
    WINDOW in_time AS (ORDER BY copy_date)
), daily AS (
    SELECT * FROM employee_copies JOIN days USING (copy_date)
    QUALIFY row_number() OVER (PARTITION BY employeeid, copy_date ORDER BY copy_row_id DESC) = 1
), runs AS (
    SELECT *, day_number - row_number() OVER (
        PARTITION BY employeeid, employeename, department, role, teamcode, isactive
        ORDER BY copy_date) AS run
    FROM daily
)
SELECT arg_min(copy_row_id, copy_date) AS employee_version_id, employeeid AS employee_id,
    employeename AS employee_name, department, role, teamcode AS team_code, isactive AS is_active,
    min(copy_date) AS valid_from, arg_max_null(next_day, copy_date) AS valid_to,
    valid_to IS NULL AS is_current
FROM runs
GROUP BY employeeid, employeename, department, role, teamcode, isactive, run
