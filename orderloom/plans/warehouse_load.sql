-- The orders after a load, by their natural keys.
SELECT
    order_id, craftsman_name, craftsman_email, customer_name, customer_email,
    product_name, product_description, product_price,
    order_created_date, order_completion_date, order_status, load_dttm, action
FROM ${loaded_orders}
