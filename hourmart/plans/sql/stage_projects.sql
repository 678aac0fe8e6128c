SELECT * REPLACE (coalesce(budget_usd, 0)::DOUBLE AS budget_usd)
FROM projects p(project_id, project_code, project_name, client_id, pm_user_id, office_id,
    budget_usd, status, closed_date)
