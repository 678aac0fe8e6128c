WITH latest_projects AS (
    SELECT * FROM (FROM src_projects UNION ALL BY NAME FROM project_changes)
    QUALIFY row_number() OVER (
        PARTITION BY project_id ORDER BY updated_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1
)
SELECT project_id AS project_key,
    * EXCLUDE (change_id) REPLACE (coalesce(budget_usd, 0)::DOUBLE AS budget_usd),
    CASE WHEN project_id NOT IN (SELECT project_id FROM src_projects) THEN 'inserted'
        WHEN change_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS action
FROM latest_projects
