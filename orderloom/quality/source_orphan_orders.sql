-- The order rows that find no master row, per link.
SELECT link, order_id, craftsman_id, product_id, customer_id, count(*) AS row_count
FROM (
    SELECT 'src2_product' AS link, order_id, craftsman_id, product_id
    FROM src2_orders_customers ANTI JOIN src2_masters_products USING (product_id, craftsman_id)
    UNION ALL BY NAME
    SELECT 'src3_craftsman' AS link, order_id, craftsman_id
    FROM src3_orders ANTI JOIN src3_craftsmen USING (craftsman_id)
    UNION ALL BY NAME
    SELECT 'src3_customer' AS link, order_id, customer_id
    FROM src3_orders ANTI JOIN src3_customers USING (customer_id)
    UNION ALL BY NAME
    SELECT 'ext_customer' AS link, order_id, customer_id
    FROM ext_orders ANTI JOIN ext_customers USING (customer_id)
)
GROUP BY ALL
