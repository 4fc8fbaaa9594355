-- The row balance of one uninterrupted load.
WITH actions AS (
    SELECT 'd_craftsman' AS table_name, action FROM ${merge_craftsman_dim}
    UNION ALL SELECT 'd_product', action FROM ${merge_product_dim}
    UNION ALL SELECT 'd_customer', action FROM ${merge_customer_dim}
    UNION ALL SELECT 'f_order', action FROM ${loaded_orders}
    UNION ALL SELECT unnest(['d_craftsman', 'd_product', 'd_customer', 'f_order']), NULL
)
SELECT
    table_name,
    count(*) FILTER (action != 'inserted') AS rows_before,
    count(*) FILTER (action = 'inserted') AS rows_inserted,
    count(*) FILTER (action = 'updated') AS rows_updated,
    count(action) AS rows_after,
    count(action) AS distinct_ids
FROM actions
GROUP BY table_name
