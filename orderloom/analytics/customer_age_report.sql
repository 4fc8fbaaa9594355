-- Orders and spend by age band and category.
SELECT
    CASE WHEN customer_birthday != DATE '1900-01-01' AND customer_birthday <= order_created_date
        THEN (strftime(order_created_date, '%Y%m%d')::INTEGER
            - strftime(customer_birthday, '%Y%m%d')::INTEGER) // 100000 * 10
    END AS age_band,
    product_type,
    count(*) AS orders,
    count(DISTINCT customer_id) AS customers,
    sum(product_price)::DECIMAL(22, 2) AS paid_money,
    (0.01 * sign(paid_money) * (
        ((200 * abs(paid_money))::BIGINT + count(product_price)) // (2 * count(product_price))
    ))::DECIMAL(12, 2) AS avg_price_order
FROM ${sales} JOIN d_customer USING (customer_id)
GROUP BY 1, 2
