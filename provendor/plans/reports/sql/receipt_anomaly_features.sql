-- Quantities and prices are scaled to whole numbers, so that a division gives an exact half where there is one.
SELECT inspection_id, receipt_id, po_id, supplier_id, name AS supplier_name, received_date, defect_rate_pct,
       round_even(1e4 * round(1e5 * received_quantity) / nullif(round(1e5 * quantity), 0), 0) / 1e4
           AS fulfillment_ratio,
       (received_date - expected_delivery)::INTEGER AS delivery_delay_days,
       round_even(1e4 * round(1e5 * (unit_price - baseline_price_index))
                  / nullif(round(1e5 * baseline_price_index), 0), 0) / 1e4 AS unit_price_vs_baseline
FROM {{traced_inspections}} JOIN suppliers USING (supplier_id)
