WITH master(dimension, member_key, member_name, category) AS (
    SELECT 'client', client_id, client_name, industry FROM src_clients
    UNION ALL SELECT 'office', office_id, office_name, region_name FROM src_offices
), used(dimension, member_key, project_id) AS (
    SELECT 'client', client_id, project_id FROM src_projects WHERE client_id IS NOT NULL
    UNION SELECT 'office', office_id, project_id FROM src_projects WHERE office_id IS NOT NULL
)
SELECT dimension, member_key, member_name, category, master.member_key IS NOT NULL AS in_master,
    count(project_id) AS projects
FROM master FULL JOIN used USING (dimension, member_key)
GROUP BY ALL
