-- Each craftsman's monthly earnings, orders, buyers, speed and top category.
WITH dated AS (
    SELECT *, count(product_type) OVER (PARTITION BY craftsman_id, month, product_type) AS ordered
    FROM ${joined_orders}
    WHERE month IS NOT NULL
)
SELECT
    craftsman_id,
    report_period,
    craftsman_name,
    round(sum(product_price) * 0.1, 2)::DECIMAL(22, 2) AS platform_money,
    (sum(product_price) - platform_money)::DECIMAL(22, 2) AS craftsman_money,
    (0.01 * sign(sum(product_price)) * (
        ((200 * abs(sum(product_price)))::BIGINT + count(product_price))
        // (2 * count(product_price))
    ))::DECIMAL(12, 2) AS avg_price_order,
    count(*) AS count_order,
    count(DISTINCT customer_id) AS customers,
    median(days)::DECIMAL(10, 1) AS median_time_order_completed,
    first(product_type ORDER BY ordered DESC, product_type) AS top_product_category,
    count(*) FILTER (order_status = 'done') AS count_order_done,
    count(*) FILTER (order_status != 'done') AS count_order_not_done
FROM dated
GROUP BY 1, 2, 3
