-- Unified rows under every combination of warehouse ids that their natural keys have.
SELECT
    order_id AS source_order_id,
    d_product.product_id, d_craftsman.craftsman_id, d_customer.customer_id,
    order_created_date, order_completion_date, order_status
FROM ${source_union}
JOIN d_product USING (product_name, product_description, product_price)
JOIN d_craftsman USING (craftsman_name, craftsman_email)
JOIN d_customer USING (customer_name, customer_email)
