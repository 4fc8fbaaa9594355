-- Completion-time percentiles per craftsman and category.
WITH timed AS (
    SELECT *, median(days) OVER (PARTITION BY product_type) AS category_median_days
    FROM ${sales}
    WHERE days >= 0
)
SELECT
    craftsman_id,
    product_type,
    count(*) AS orders,
    quantile_cont(days, 0.5) AS median_days,
    quantile_cont(days, 0.9) AS p90_days,
    max(days) AS max_days,
    category_median_days,
    count(*) FILTER (days > category_median_days) AS slower_orders
FROM timed
GROUP BY craftsman_id, product_type, category_median_days
