-- Each month's orders by whether the report shows them, rejects them or never meets them.
WITH fates AS (
    SELECT order_id, product_price, violations = '' AS accepted
    FROM ${joined_orders} AS joined
    JOIN ${report_candidates} AS months
        ON months.customer_id = joined.customer_id
        AND months.report_period IS NOT DISTINCT FROM joined.report_period
)
SELECT
    strftime(order_created_date, '%Y-%m') AS report_period,
    count(*) AS orders,
    count(*) FILTER (accepted) AS reported_orders,
    coalesce(sum(product_price) FILTER (accepted), 0)::DECIMAL(22, 2) AS reported_money,
    count(*) FILTER (NOT accepted) AS rejected_orders,
    coalesce(sum(product_price) FILTER (NOT accepted), 0)::DECIMAL(22, 2) AS rejected_money,
    count(*) FILTER (accepted IS NULL) AS unjoined_orders
FROM f_order LEFT JOIN fates USING (order_id)
GROUP BY 1
