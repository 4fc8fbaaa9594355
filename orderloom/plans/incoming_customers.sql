-- The latest version of each customer key, and every distinct version of a key with a null.
SELECT DISTINCT customer_name, customer_address, customer_birthday, customer_email
FROM ${source_union}
QUALIFY customer_name IS NULL OR customer_email IS NULL OR 1 = row_number() OVER (
    PARTITION BY customer_name, customer_email
    ORDER BY order_created_date DESC NULLS LAST,
        customer_address DESC NULLS LAST, customer_birthday DESC NULLS LAST
)
