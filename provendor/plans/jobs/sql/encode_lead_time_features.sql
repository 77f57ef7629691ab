WITH used AS (
    SELECT * FROM {{training_orders}}
    WHERE supplier_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND expected_delivery IS NOT NULL
), listed AS (
    SELECT *, (SELECT list_sort(list_distinct(list(category))) FROM used) AS categories FROM used
)
SELECT po_id, dense_rank() OVER (ORDER BY supplier_id) - 1 AS supplier_index,
       [(name IS NOT DISTINCT FROM category)::INTEGER FOR name IN categories] AS category_flags,
       (8 + len(categories))::INTEGER AS feature_count
FROM listed
