-- The monthly customer report, without its generated id.
SELECT
    customer_id, customer_name, customer_address, customer_birthday, customer_email,
    round(paid)::BIGINT AS customer_paid_money,
    round(paid * 0.1, 2)::DECIMAL(15, 2) AS platform_received_money,
    count_order,
    avg_price_order::DECIMAL(10, 2) AS avg_price_order,
    median_time_order_completed, top_product_category, top_craftsman_id,
    COLUMNS('^count_order_'),
    report_period
FROM ${report_candidates}
WHERE violations = ''
