-- Every field of every well-formed export record, by header name, read as text and as each other type.
WITH split AS (
    SELECT line_id, table_name,
           [[CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
             FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
            FOR line IN [header_line, record_line]
            IF regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)+')] AS lines
    FROM export_lines
), cells AS (
    SELECT line_id, table_name, unnest(lines[1]) AS name, nullif(unnest(lines[2]), '') AS as_text,
           unnest(range(len(lines[1]))) AS position
    FROM split
    WHERE len(lines[1]) = len(lines[2])
)
SELECT line_id, table_name, name, as_text,
       CASE WHEN regexp_full_match(as_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND as_text >= '0001'
            THEN try_cast(as_text AS DATE) END AS as_date,
       CASE WHEN regexp_full_match(as_text, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(as_text AS DOUBLE) END AS as_double,
       CASE WHEN regexp_full_match(as_text, '-?[0-9]+') THEN try_cast(as_text AS INTEGER) END AS as_int,
       as_text IS NOT NULL AND CASE
           WHEN name IN ('contract_start', 'contract_end', 'order_date', 'expected_delivery', 'actual_delivery',
                         'received_date', 'inspection_date', 'comm_date', 'start_date', 'end_date')
               THEN as_date IS NULL
           WHEN name IN ('baseline_price_index', 'quantity', 'unit_price', 'total_value', 'received_quantity',
                         'defect_rate_pct', 'response_time_hours', 'value_inr', 'sla_defect_limit_pct')
               THEN as_double IS NULL
           WHEN name IN ('is_active', 'sla_lead_time_days') THEN as_int IS NULL
           ELSE false END AS is_unreadable
FROM cells
QUALIFY position = min(position) OVER (PARTITION BY line_id, name)
