-- The customers after merging the wide feed alone.
WITH
    src2_orders_customers AS (FROM main.src2_orders_customers LIMIT 0),
    src3_orders AS (FROM main.src3_orders LIMIT 0),
    ext_orders AS (FROM main.ext_orders LIMIT 0)
FROM ${merge_customer_dim}
