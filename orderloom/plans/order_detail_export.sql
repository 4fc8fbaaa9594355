-- The flat order table.
SELECT
    order_id, order_created_date, order_completion_date, order_status,
    customer_id, customer_name, craftsman_id, craftsman_name,
    product_id, product_name, product_type, product_price,
    days AS diff_order_date, coalesce(report_period, 'unknown') AS report_period
FROM ${joined_orders}
