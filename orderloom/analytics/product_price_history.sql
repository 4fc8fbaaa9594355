-- Each item's prices in order of first use.
SELECT
    product_name,
    product_description,
    (row_number() OVER w)::INTEGER AS price_no,
    product_price,
    min(order_created_date) AS first_order_date,
    max(order_created_date) AS last_order_date,
    count(*) AS orders,
    lag(product_price) OVER w AS previous_price,
    (product_price - previous_price)::DOUBLE / nullif(previous_price, 0)::DOUBLE AS change_ratio
FROM ${sales}
WHERE COLUMNS('_(name|description|price|created_date)$') IS NOT NULL
GROUP BY product_name, product_description, product_price
WINDOW w AS (
    PARTITION BY product_name, product_description ORDER BY min(order_created_date), product_price
)
