WITH RECURSIVE own AS (
    SELECT client_id, coalesce(sum(hours::DECIMAL(19, 2) * hourly_rate_usd) FILTER (is_billable), 0) AS revenue
    FROM src_clients
    LEFT JOIN (SELECT DISTINCT * FROM src_projects) USING (client_id)
    LEFT JOIN (FROM src_timesheet_entries WHERE is_approved) USING (project_id)
    GROUP BY ALL
), tree(client_id, path) AS (
    SELECT client_id, [client_id] FROM src_clients
    WHERE parent_client_id IS NULL OR parent_client_id NOT IN (SELECT client_id FROM src_clients)
    UNION ALL
    SELECT c.client_id, list_append(path, c.client_id)
    FROM src_clients c JOIN tree ON c.parent_client_id = tree.client_id
), grouped AS (
    SELECT owner AS client_id, sum(revenue) AS total
    FROM (SELECT client_id, unnest(path) AS owner FROM tree) JOIN own USING (client_id)
    GROUP BY owner
)
SELECT client_id, path[1] AS root_client_id, (len(path) - 1)::INT AS depth,
    revenue::DOUBLE AS own_revenue_usd, total::DOUBLE AS group_revenue_usd
FROM own LEFT JOIN tree USING (client_id) LEFT JOIN grouped USING (client_id)
