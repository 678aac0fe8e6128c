SELECT s.change_id, s.entry_id, s.changed_at AS submitted_at,
    min(a.changed_at) AS first_approved_at, count(a.change_id) > 0 AS in_time
FROM entry_changes s
LEFT JOIN entry_changes a ON a.entry_id = s.entry_id AND a.is_approved AND a.change_type <> 'delete'
    AND a.changed_at BETWEEN s.changed_at AND s.changed_at + INTERVAL 168 HOUR
WHERE s.change_type = 'insert' GROUP BY ALL
