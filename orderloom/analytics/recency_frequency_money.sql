-- Each customer's days since their last order, number of orders and spend.
SELECT
    customer_id,
    (DATE '2024-11-15' - max(order_created_date))::INTEGER AS recency_days,
    count(*) AS orders,
    coalesce(sum(product_price), 0)::DECIMAL(22, 2) AS paid_money
FROM ${sales}
WHERE order_created_date <= DATE '2024-11-15'
GROUP BY customer_id
