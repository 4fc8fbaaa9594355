-- Orders with their product, creation month and days to completion.
SELECT
    f_order.*,
    d_product.* EXCLUDE (product_id, load_dttm),
    d_product.load_dttm AS product_load_dttm,
    date_trunc('month', order_created_date)::DATE AS month,
    strftime(order_created_date, '%Y-%m') AS report_period,
    (order_completion_date - order_created_date)::INTEGER AS days
FROM f_order JOIN d_product USING (product_id)
