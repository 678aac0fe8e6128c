WITH staffing AS (
    SELECT *, count(*) OVER (PARTITION BY project_id) AS size
    FROM (
        SELECT DISTINCT project_id, employee_id, date_trunc('month', entry_date)::DATE AS month
        FROM src_timesheet_entries
        WHERE is_approved AND is_billable
            AND project_id IS NOT NULL AND employee_id IS NOT NULL AND entry_date IS NOT NULL
    )
)
SELECT a.project_id AS project_a, b.project_id AS project_b, count(*) AS shared_person_months,
    count(DISTINCT employee_id) AS shared_people,
    count(*) / (min(a.size) + min(b.size) - count(*)) AS overlap_share
FROM staffing a JOIN staffing b USING (employee_id, month)
WHERE a.project_id < b.project_id GROUP BY ALL
