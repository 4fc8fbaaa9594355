-- The active customers and spend of each cohort in each later month.
WITH dated AS (
    SELECT *, min(month) OVER (PARTITION BY customer_id) AS first_month
    FROM ${sales}
    WHERE month IS NOT NULL
)
SELECT
    strftime(first_month, '%Y-%m') AS cohort,
    datediff('month', first_month, month)::INTEGER AS months_since,
    (SELECT count(DISTINCT customer_id) FROM dated d WHERE d.first_month = dated.first_month)
        AS cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / max(active_customers) OVER (PARTITION BY first_month) AS retention,
    coalesce(sum(product_price), 0)::DECIMAL(22, 2) AS paid_money
FROM dated
GROUP BY first_month, month
