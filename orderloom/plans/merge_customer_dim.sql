-- The customers after the merge. The ids of inserted rows are one valid choice among many.
WITH incoming AS ${incoming_customers}
SELECT
    customer_id, incoming.*, TIMESTAMP '2025-01-01 05:00:00' AS load_dttm, 'updated' AS action
FROM incoming JOIN d_customer USING (customer_name, customer_email)
UNION ALL
SELECT *, 'kept' FROM d_customer ANTI JOIN incoming USING (customer_name, customer_email)
UNION ALL
SELECT
    (SELECT coalesce(max(customer_id), 0) FROM (FROM d_customer UNION ALL BY NAME FROM f_order))
        + row_number() OVER (ORDER BY incoming),
    *, TIMESTAMP '2025-01-01 05:00:00', 'inserted'
FROM incoming ANTI JOIN d_customer USING (customer_name, customer_email)
