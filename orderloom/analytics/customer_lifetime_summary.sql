-- One line per customer over their whole history.
WITH
    sales AS ${sales},
    gaps AS (
        SELECT customer_id, order_created_date
            - lag(order_created_date) OVER (PARTITION BY customer_id ORDER BY order_created_date)
            AS gap
        FROM (SELECT DISTINCT customer_id, order_created_date FROM sales)
    )
SELECT
    customer_id,
    customer_name,
    count(order_id) AS orders,
    coalesce(sum(product_price), 0)::DECIMAL(22, 2) AS paid_money,
    round(paid_money * 0.1, 2)::DECIMAL(22, 2) AS platform_money,
    count(DISTINCT craftsman_id) AS craftsmen,
    min(order_created_date) AS first_order_date,
    max(order_created_date) AS last_order_date,
    count(DISTINCT month) AS active_months,
    (SELECT median(gap) FROM gaps WHERE gaps.customer_id = d_customer.customer_id)::DECIMAL(10, 1)
        AS median_gap_days
FROM d_customer LEFT JOIN sales USING (customer_id)
GROUP BY d_customer.customer_id, customer_name
