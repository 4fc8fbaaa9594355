-- The customers that an extract really changes or adds.
SELECT
    stored.customer_id AS old_customer_id,
    customer_name,
    customer_email,
    stored.customer_address AS old_address,
    incoming.customer_address AS new_address,
    stored.customer_birthday AS old_birthday,
    incoming.customer_birthday AS new_birthday,
    if(old_customer_id IS NULL, 'inserted', 'updated') AS action,
    TIMESTAMP '2025-01-01 05:00:00' AS load_dttm
FROM ${incoming_customers} AS incoming
LEFT JOIN d_customer AS stored USING (customer_name, customer_email)
WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL AND (
    old_customer_id IS NULL
    OR old_address IS DISTINCT FROM new_address
    OR old_birthday IS DISTINCT FROM new_birthday
)
