-- The fact after the merge. The ids of inserted rows are one valid choice among many.
WITH incoming AS (
    SELECT * EXCLUDE (source_order_id)
    FROM ${resolve_order_keys}
    QUALIFY order_created_date IS NULL OR 1 = row_number() OVER (
        PARTITION BY product_id, craftsman_id, customer_id, order_created_date
        ORDER BY order_completion_date DESC NULLS LAST,
            order_status IS NULL,
            list_position(['created', 'in progress', 'delivery', 'done'], order_status)
                DESC NULLS FIRST,
            order_status DESC
    )
)
SELECT order_id, incoming.*, TIMESTAMP '2025-01-01 05:00:00' AS load_dttm, 'updated' AS action
FROM incoming JOIN f_order USING (product_id, craftsman_id, customer_id, order_created_date)
UNION ALL
SELECT *, 'kept'
FROM f_order ANTI JOIN incoming USING (product_id, craftsman_id, customer_id, order_created_date)
UNION ALL
SELECT
    (SELECT coalesce(max(order_id), 0) FROM f_order) + row_number() OVER (),
    *, TIMESTAMP '2025-01-01 05:00:00', 'inserted'
FROM incoming ANTI JOIN f_order USING (product_id, craftsman_id, customer_id, order_created_date)
