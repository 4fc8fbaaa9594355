-- Orders by which of their stamps are after the watermark.
SELECT
    load_dttm > TIMESTAMP '2024-11-01 05:00:00' AS order_changed,
    craftsman_load_dttm > TIMESTAMP '2024-11-01 05:00:00' AS craftsman_changed,
    customer_load_dttm > TIMESTAMP '2024-11-01 05:00:00' AS customer_changed,
    product_load_dttm > TIMESTAMP '2024-11-01 05:00:00' AS product_changed,
    count(*) AS orders,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT (customer_id, month)) FILTER (month IS NOT NULL) AS customer_months,
    count(*) / sum(count(*)) OVER () AS order_share
FROM ${joined_orders}
GROUP BY 1, 2, 3, 4
