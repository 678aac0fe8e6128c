SELECT * REPLACE (allocated_usd::DOUBLE AS allocated_usd)
FROM src_budget_allocations ANTI JOIN src_projects USING (project_id)
WHERE project_id IS NOT NULL
