SELECT project_id AS project_key, * REPLACE (coalesce(budget_usd, 0)::DOUBLE AS budget_usd)
FROM src_projects
