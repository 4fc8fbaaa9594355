-- How favourite categories follow each other over a customer's active months.
WITH favourites AS (
    SELECT DISTINCT ON (customer_id, month) customer_id, month, product_type
    FROM ${sales}
    WHERE month IS NOT NULL AND product_type IS NOT NULL
    GROUP BY customer_id, month, product_type
    ORDER BY count(*) DESC, product_type
)
SELECT
    a.product_type AS from_category,
    b.product_type AS to_category,
    count(*) AS shifts,
    count(DISTINCT a.customer_id) AS customers,
    shifts / sum(shifts) OVER (PARTITION BY a.product_type) AS share
FROM favourites a ASOF JOIN favourites b ON a.customer_id = b.customer_id AND a.month < b.month
GROUP BY a.product_type, b.product_type
