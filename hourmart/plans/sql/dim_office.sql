SELECT office_id AS office_key, office_id, NULL::TEXT AS office_name
FROM src_projects GROUP BY office_id HAVING office_id IS NOT NULL
