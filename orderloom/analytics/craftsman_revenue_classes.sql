-- Craftsmen by revenue, with cumulative share and class.
SELECT
    craftsman_id,
    sum(product_price)::DECIMAL(22, 2) AS revenue,
    row_number() OVER w AS place,
    (sum(revenue) OVER w)::DOUBLE / (sum(revenue) OVER ())::DOUBLE AS cumulative_share,
    CASE
        WHEN sum(revenue) OVER w - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
        WHEN sum(revenue) OVER w - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS revenue_class
FROM ${sales}
WHERE product_price > 0
GROUP BY craftsman_id
WINDOW w AS (ORDER BY sum(product_price) DESC, craftsman_id)
