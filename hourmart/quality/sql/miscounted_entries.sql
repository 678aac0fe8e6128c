SELECT entry_id, hours::DOUBLE AS hours, copies,
    (SELECT count(*) FROM src_employees v WHERE v.employee_id = e.employee_id
        AND v.valid_from::DATE <= e.entry_date
        AND e.entry_date < coalesce(v.valid_to::DATE, DATE '9999-12-31')) AS version_rows,
    (SELECT count(*) FROM src_projects p WHERE p.project_id = e.project_id) AS project_rows,
    copies * (SELECT count(*) FROM src_employees v, src_projects p
        WHERE p.project_id = e.project_id AND v.employee_id = e.employee_id
        AND v.valid_from::DATE <= e.entry_date
        AND e.entry_date < coalesce(v.valid_to::DATE, DATE '9999-12-31')) AS times_counted
FROM (SELECT *, count(*) AS copies FROM src_timesheet_entries WHERE is_approved GROUP BY ALL) e
WHERE times_counted <> 1
