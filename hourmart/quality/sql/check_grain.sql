SELECT project_id, budget_month, count(*) AS occurrences FROM src_budget_allocations
GROUP BY ALL HAVING count(*) > 1
