-- The violations of each key, foreign key and date check.
WITH
    stored(table_name, id, merge_key, whole, used) AS (
        SELECT 'd_craftsman', craftsman_id, json_array(craftsman_name, craftsman_email),
            craftsman_name || craftsman_email IS NOT NULL,
            craftsman_id IN (SELECT craftsman_id FROM f_order)
        FROM d_craftsman
        UNION ALL
        SELECT 'd_customer', customer_id, json_array(customer_name, customer_email),
            customer_name || customer_email IS NOT NULL,
            customer_id IN (SELECT customer_id FROM f_order)
        FROM d_customer
        UNION ALL
        SELECT 'd_product', product_id,
            json_array(product_name, product_description, product_price),
            product_name || product_description || product_price IS NOT NULL,
            product_id IN (SELECT product_id FROM f_order)
        FROM d_product
        UNION ALL
        SELECT 'f_order', order_id,
            json_array(product_id, craftsman_id, customer_id, order_created_date),
            order_created_date IS NOT NULL, true
        FROM f_order
        UNION ALL
        SELECT unnest(['d_craftsman', 'd_customer', 'd_product', 'f_order']), NULL, NULL, NULL, NULL
    ),
    keys AS (
        SELECT
            table_name,
            count(id) - count(DISTINCT id) AS repeated_id,
            count(*) FILTER (NOT whole) AS null_key,
            count(*) FILTER (whole) - count(DISTINCT merge_key) FILTER (whole) AS repeated_key,
            if(table_name = 'f_order', NULL, count(*) FILTER (NOT used)) AS unused
        FROM stored
        GROUP BY table_name
    ),
    facts AS (
        SELECT
            'f_order' AS table_name,
            count(*) - count(d_craftsman.load_dttm) AS missing_craftsman,
            count(*) - count(d_product.load_dttm) AS missing_product,
            count(*) - count(d_customer.load_dttm) AS missing_customer,
            count(*) FILTER (order_completion_date < order_created_date)
                AS completed_before_created,
            count(*) FILTER (order_status = 'done' AND order_completion_date IS NULL)
                AS done_without_completion
        FROM f_order
        LEFT JOIN d_craftsman USING (craftsman_id)
        LEFT JOIN d_product USING (product_id)
        LEFT JOIN d_customer USING (customer_id)
    )
UNPIVOT (FROM keys UNION ALL BY NAME FROM facts)
ON COLUMNS(* EXCLUDE (table_name)) INTO NAME check_name VALUE violations
