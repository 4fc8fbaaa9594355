-- The row balance of a load that restamps a stored row only where its attributes change.
WITH restamped AS (
    SELECT 'd_craftsman' AS table_name, count(*) AS changed
    FROM (
        SELECT * EXCLUDE (load_dttm, action) FROM ${merge_craftsman_dim} WHERE action = 'updated'
        EXCEPT SELECT * EXCLUDE (load_dttm) FROM d_craftsman
    )
    UNION ALL
    SELECT 'd_product', count(*)
    FROM (
        SELECT * EXCLUDE (load_dttm, action) FROM ${merge_product_dim} WHERE action = 'updated'
        EXCEPT SELECT * EXCLUDE (load_dttm) FROM d_product
    )
    UNION ALL
    SELECT 'd_customer', count(*)
    FROM (
        SELECT * EXCLUDE (load_dttm, action) FROM ${merge_customer_dim} WHERE action = 'updated'
        EXCEPT SELECT * EXCLUDE (load_dttm) FROM d_customer
    )
    UNION ALL
    SELECT 'f_order', count(*)
    FROM (
        SELECT COLUMNS('^order_') FROM ${loaded_orders} WHERE action = 'updated'
        EXCEPT SELECT COLUMNS('^order_') FROM f_order
    )
)
SELECT balance.* REPLACE (changed AS rows_updated)
FROM ${warehouse_load_restart} AS balance JOIN restamped USING (table_name)
