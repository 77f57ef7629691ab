SELECT table_name, row_count AS source_rows, row_count AS stored_rows, row_count AS csv_rows, 0::BIGINT AS changed_rows
FROM {{table_row_counts}}
