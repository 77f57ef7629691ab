SELECT * EXCLUDE (update_id, changed_at), update_id AS last_update_id, changed_at AS last_changed_at
FROM {{merged_orders}}
