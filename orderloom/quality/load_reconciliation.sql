-- The extract's orders per month, by how many warehouse rows each has.
WITH
    delivered AS (
        SELECT DISTINCT COLUMNS('_(name|email|description|price|created_date)$')
        FROM ${source_union}
        WHERE COLUMNS('_(name|email|description|price|created_date)$') IS NOT NULL
    ),
    matched AS (
        SELECT delivered.*, count(order_id) AS stored
        FROM delivered NATURAL LEFT JOIN ${joined_orders}
        GROUP BY ALL
    )
SELECT
    strftime(order_created_date, '%Y-%m') AS report_period,
    count(*) AS source_orders,
    count(*) FILTER (stored > 0) AS loaded_orders,
    count(*) FILTER (stored = 0) AS missing_orders,
    sum(greatest(stored - 1, 0))::BIGINT AS surplus_rows,
    sum(product_price)::DECIMAL(22, 2) AS source_money,
    sum(if(stored = 0, product_price, 0))::DECIMAL(22, 2) AS missing_money
FROM matched
GROUP BY 1
