-- The order keys that several unified rows hold.
SELECT
    craftsman_name, craftsman_email, customer_name, customer_email,
    product_name, product_description, product_price, order_created_date,
    count(*) AS source_rows,
    count(DISTINCT order_id) AS order_ids,
    count(DISTINCT (order_status, order_completion_date)) AS states,
    if(states > 1, 'state_conflict', if(order_ids > 1, 'several_ids', 'other')) AS kind
FROM ${source_union}
WHERE COLUMNS('_(name|email|description|price|created_date)$') IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
HAVING source_rows > 1
