-- Source ids and the warehouse ids that their natural keys have.
WITH feeds AS ${feed_rows}, matches AS (
    SELECT feed, 'craftsman' AS entity, feeds.craftsman_id AS source_id,
        d_craftsman.craftsman_id AS warehouse_id, order_id
    FROM feeds LEFT JOIN d_craftsman USING (craftsman_name, craftsman_email)
    UNION
    SELECT feed, 'product', feeds.product_id, d_product.product_id, order_id
    FROM feeds LEFT JOIN d_product USING (product_name, product_description, product_price)
    UNION
    SELECT feed, 'customer', feeds.customer_id, d_customer.customer_id, order_id
    FROM feeds LEFT JOIN d_customer USING (customer_name, customer_email)
)
SELECT feed, entity, source_id, warehouse_id, count(*) AS orders
FROM matches
WHERE source_id IS NOT NULL
GROUP BY ALL
