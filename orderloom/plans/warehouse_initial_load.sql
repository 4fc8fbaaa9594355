-- The fully joined orders after a load into an empty warehouse.
WITH
    d_craftsman AS (FROM main.d_craftsman LIMIT 0),
    d_product AS (FROM main.d_product LIMIT 0),
    d_customer AS (FROM main.d_customer LIMIT 0),
    f_order AS (FROM main.f_order LIMIT 0)
SELECT
    COLUMNS('^order_'), COLUMNS('^craftsman_'), COLUMNS('^product_'), COLUMNS('^customer_'),
    load_dttm
FROM ${loaded_orders}
