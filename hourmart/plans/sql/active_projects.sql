SELECT * EXCLUDE (closeddate) REPLACE (coalesce(budget_usd, 0)::DOUBLE AS budget_usd)
FROM projects p(project_id, project_code, project_name, client_id, pm_user_id, office_id, budget_usd)
WHERE (status IN ('Active', 'OnHold') OR status = 'Closed' AND closeddate >= DATE '2024-07-01')
