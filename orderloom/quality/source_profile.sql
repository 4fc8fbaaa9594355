-- Statistics for each column of the eight source tables.
WITH
    records AS (
        SELECT 'src1_orders_wide' AS table_name, to_json(t) AS record FROM src1_orders_wide t
        UNION ALL SELECT 'src2_orders_customers', to_json(t) FROM src2_orders_customers t
        UNION ALL SELECT 'src2_masters_products', to_json(t) FROM src2_masters_products t
        UNION ALL SELECT 'src3_orders', to_json(t) FROM src3_orders t
        UNION ALL SELECT 'src3_craftsmen', to_json(t) FROM src3_craftsmen t
        UNION ALL SELECT 'src3_customers', to_json(t) FROM src3_customers t
        UNION ALL SELECT 'ext_orders', to_json(t) FROM ext_orders t
        UNION ALL SELECT 'ext_customers', to_json(t) FROM ext_customers t
    ),
    cells AS (
        SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text, record,
            record ->> column_name AS cell
        FROM information_schema.columns LEFT JOIN records USING (table_name)
        WHERE regexp_matches(table_name, '^(src[123]|ext)_')
    )
SELECT
    table_name,
    column_name,
    count(record) AS row_count,
    count(record) - count(DISTINCT record) AS repeated_rows,
    count(record) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    if(is_text, count(*) FILTER (trim(cell, ' ') = ''), NULL) AS blank_count,
    if(is_text, max(length(cell)), NULL)::INTEGER AS max_length
FROM cells
GROUP BY table_name, column_name, is_text
