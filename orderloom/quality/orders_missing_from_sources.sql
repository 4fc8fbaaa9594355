-- The covered warehouse orders whose natural key the extract lacks.
SELECT
    order_id, product_id, craftsman_id, customer_id,
    order_created_date, order_completion_date, order_status, load_dttm, product_price
FROM ${joined_orders}
ANTI JOIN ${source_union} USING (
    craftsman_name, craftsman_email, customer_name, customer_email,
    product_name, product_description, product_price, order_created_date
)
WHERE order_created_date >= DATE '2024-07-01'
