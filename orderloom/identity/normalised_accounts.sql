-- Each account's name, birthday and email, null where they say nothing.
SELECT
    customer_id AS id,
    nullif(lower(trim(customer_name, ' ')), '') AS name,
    nullif(customer_birthday, DATE '1900-01-01') AS birthday,
    nullif(lower(trim(customer_email, ' ')), '') AS email
FROM d_customer
