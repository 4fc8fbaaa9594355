-- Every order with the version of its customer that covers its creation date.
SELECT
    order_id, customer_id, order_created_date, version_no,
    versions.customer_address AS address_then,
    stored.customer_address AS address_now,
    if(version_no IS NULL, NULL, address_then IS DISTINCT FROM address_now) AS moved_since
FROM f_order
LEFT JOIN d_customer AS stored USING (customer_id)
LEFT JOIN ${customer_dim_history} AS versions
    ON versions.customer_name = stored.customer_name
    AND versions.customer_email = stored.customer_email
    AND order_created_date >= valid_from
    AND order_created_date < coalesce(valid_to, DATE 'infinity')
