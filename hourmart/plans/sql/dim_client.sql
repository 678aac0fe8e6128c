SELECT client_id AS client_key, client_id, NULL::TEXT AS client_name
FROM src_projects GROUP BY client_id HAVING client_id IS NOT NULL
