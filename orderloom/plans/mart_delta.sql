-- The delta with what the report needs.
SELECT
    order_id, customer_id, customer_name, customer_address, customer_birthday, customer_email,
    craftsman_id, product_id, product_price, product_type, order_status,
    craftsman_load_dttm, customer_load_dttm, product_load_dttm,
    days AS diff_order_date, report_period
FROM ${delta_orders}
