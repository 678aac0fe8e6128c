WITH RECURSIVE known AS (
    SELECT DISTINCT * FROM src_timesheet_entries
    WHERE is_approved AND is_billable
        AND project_id IN (SELECT project_id FROM src_projects)
        AND employee_id IN (SELECT employee_id FROM src_employees)
), members AS (
    SELECT DISTINCT date_trunc('quarter', entry_date)::DATE AS quarter_start, project_id, employee_id
    FROM known WHERE entry_date IS NOT NULL
), links AS (
    SELECT DISTINCT quarter_start, a.employee_id, b.employee_id AS colleague
    FROM members a JOIN members b USING (quarter_start, project_id)
), reached(quarter_start, employee_id, origin) AS (
    SELECT quarter_start, employee_id, min(colleague) FROM links GROUP BY ALL
    UNION
    SELECT quarter_start, colleague, origin FROM reached JOIN links USING (quarter_start, employee_id)
    WHERE origin < colleague
)
SELECT *, count(*) OVER (PARTITION BY quarter_start, cluster_id) AS cluster_size
FROM (SELECT quarter_start, employee_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
