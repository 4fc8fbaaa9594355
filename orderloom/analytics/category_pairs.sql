-- Confidence and lift of the categories that share a customer's month.
WITH
    items AS (
        SELECT DISTINCT (customer_id, month) AS basket, product_type
        FROM ${sales}
        WHERE month IS NOT NULL AND product_type IS NOT NULL
    ),
    counted AS (SELECT *, count(*) OVER (PARTITION BY product_type) AS holding FROM items)
SELECT
    a.product_type AS category_a,
    b.product_type AS category_b,
    count(*) AS baskets,
    baskets / a.holding AS confidence,
    confidence / (b.holding / (SELECT count(DISTINCT basket) FROM items)) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_type != b.product_type
GROUP BY a.product_type, b.product_type, a.holding, b.holding
