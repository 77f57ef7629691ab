WITH priced AS (
    SELECT *, 100 * quantity::DECIMAL(19, 6) * unit_price::DECIMAL(19, 6) AS cents FROM purchase_orders
), valued AS (
    SELECT *,
           CASE WHEN cents - floor(cents) = 0.5 THEN 2 * round(cents * 0.5) ELSE round(cents) END * 0.01 AS value,
           CASE WHEN category = 'Logistics' THEN 'trips' ELSE 'units' END AS computed_unit
    FROM priced
)
SELECT po_id, total_value, value::DOUBLE AS computed_value,
       coalesce(abs(total_value::DECIMAL(28, 6) - value) > 0.015, (total_value IS NULL) != (value IS NULL))
           AS value_differs,
       unit, computed_unit, unit IS DISTINCT FROM computed_unit AS unit_differs
FROM valued
WHERE value_differs OR unit_differs
