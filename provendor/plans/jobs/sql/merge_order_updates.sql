SELECT * EXCLUDE (update_id, changed_at), update_id AS last_update_id,
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN po_id IN (SELECT po_id FROM purchase_orders) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM {{merged_orders}}
