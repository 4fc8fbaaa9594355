-- The orders that remain once twins are merged into their smallest id.
WITH
    products AS (
        SELECT a.product_id, min(b.product_id) AS new_product
        FROM d_product a JOIN d_product b USING (product_name, product_description, product_price)
        GROUP BY 1
    ),
    craftsmen AS (
        SELECT a.craftsman_id, min(b.craftsman_id) AS new_craftsman
        FROM d_craftsman a JOIN d_craftsman b USING (craftsman_name, craftsman_email)
        GROUP BY 1
    ),
    customers AS (
        SELECT a.customer_id, min(b.customer_id) AS new_customer
        FROM d_customer a JOIN d_customer b USING (customer_name, customer_email)
        GROUP BY 1
    ),
    moved AS (
        SELECT *,
            [product_id, craftsman_id, customer_id] AS old_ids,
            [coalesce(new_product, product_id), coalesce(new_craftsman, craftsman_id),
                coalesce(new_customer, customer_id)] AS ids
        FROM f_order
        LEFT JOIN products USING (product_id)
        LEFT JOIN craftsmen USING (craftsman_id)
        LEFT JOIN customers USING (customer_id)
    ),
    remaining AS (
        SELECT *,
            ids != old_ids AS repointed,
            if(order_created_date IS NULL, 0, count(*) OVER same_key - 1) AS absorbed
        FROM moved
        WINDOW same_key AS (PARTITION BY ids, order_created_date)
        QUALIFY order_created_date IS NULL
            OR 1 = row_number() OVER (same_key ORDER BY load_dttm DESC, order_id)
    )
SELECT
    order_id, ids[1] AS product_id, ids[2] AS craftsman_id, ids[3] AS customer_id,
    order_created_date, order_completion_date, order_status,
    if(repointed OR absorbed > 0, TIMESTAMP '2025-01-01 05:00:00', load_dttm) AS load_dttm,
    repointed, absorbed
FROM remaining
