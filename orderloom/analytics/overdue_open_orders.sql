-- Open orders older than the 90th percentile of their category's finished ones.
WITH
    sales AS ${sales},
    limits AS (
        SELECT product_type, list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS limit_days
        FROM sales
        WHERE order_status = 'done' AND days >= 0
        GROUP BY product_type
    )
SELECT
    order_id, customer_id, craftsman_id, product_type, order_status,
    (DATE '2024-11-15' - order_created_date)::INTEGER AS age_days, limit_days
FROM sales JOIN limits USING (product_type)
WHERE order_status IN ('created', 'in progress', 'delivery') AND age_days > limit_days
