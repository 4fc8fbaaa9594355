-- The figures per customer and month of a relation named "counted", with the exact spend.
SELECT
    customer_id, customer_name, customer_address, customer_birthday, customer_email,
    sum(product_price) AS paid,
    count(*) AS count_order,
    (
        sign(paid)
        * (((200 * abs(paid))::HUGEINT + count(product_price)) // (2 * count(product_price)))
    )::DECIMAL(18, 0) * 0.01 AS avg_price_order,
    median(days)::DECIMAL(10, 1) AS median_time_order_completed,
    count(*) FILTER (order_status = 'created') AS count_order_created,
    count(*) FILTER (order_status = 'in progress') AS count_order_in_progress,
    count(*) FILTER (order_status = 'delivery') AS count_order_delivery,
    count(*) FILTER (order_status = 'done') AS count_order_done,
    count(*) FILTER (order_status != 'done') AS count_order_not_done,
    report_period
FROM counted
GROUP BY
    customer_id, customer_name, customer_address, customer_birthday, customer_email, report_period
