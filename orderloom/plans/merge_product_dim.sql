-- The products after the merge. The ids of inserted rows are one valid choice among many.
WITH incoming AS (
    SELECT DISTINCT product_name, product_description, product_type, product_price
    FROM ${source_union}
    QUALIFY product_name IS NULL OR product_description IS NULL OR product_price IS NULL
        OR 1 = row_number() OVER (
            PARTITION BY product_name, product_description, product_price
            ORDER BY order_created_date DESC NULLS LAST, product_type DESC NULLS LAST
        )
)
SELECT product_id, incoming.*, TIMESTAMP '2025-01-01 05:00:00' AS load_dttm, 'updated' AS action
FROM incoming JOIN d_product USING (product_name, product_description, product_price)
UNION ALL
SELECT *, 'kept'
FROM d_product ANTI JOIN incoming USING (product_name, product_description, product_price)
UNION ALL
SELECT
    (SELECT coalesce(max(product_id), 0) FROM (FROM d_product UNION ALL BY NAME FROM f_order))
        + row_number() OVER (ORDER BY incoming),
    *, TIMESTAMP '2025-01-01 05:00:00', 'inserted'
FROM incoming ANTI JOIN d_product USING (product_name, product_description, product_price)
