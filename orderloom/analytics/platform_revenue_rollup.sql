-- Revenue and distinct people by category and month, with subtotals.
SELECT
    CASE grouping(order_year, report_period, product_type)
        WHEN 0 THEN 'category' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total'
    END AS level,
    order_year,
    report_period,
    product_type,
    count(*) AS orders,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT craftsman_id) AS craftsmen,
    coalesce(sum(product_price), 0)::DECIMAL(22, 2) AS paid_money,
    round(paid_money * 0.1, 2)::DECIMAL(22, 2) AS platform_money
FROM (SELECT *, year(month)::INTEGER AS order_year FROM ${sales} WHERE month IS NOT NULL)
GROUP BY ROLLUP (order_year, report_period, product_type)
HAVING orders > 0
