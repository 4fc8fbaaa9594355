-- Dated versions of each customer's address and birthday.
WITH
    sightings AS (
        SELECT DISTINCT ON (customer_name, customer_email, order_created_date) *
        FROM (FROM src1_orders_wide UNION ALL BY NAME FROM src2_orders_customers)
        WHERE COLUMNS(['customer_name', 'customer_email', 'order_created_date']) IS NOT NULL
        ORDER BY customer_address DESC NULLS LAST, customer_birthday DESC NULLS LAST
    ),
    changes AS (
        SELECT * FROM sightings
        WINDOW w AS (PARTITION BY customer_name, customer_email ORDER BY order_created_date)
        QUALIFY row_number() OVER w = 1
            OR customer_address IS DISTINCT FROM lag(customer_address) OVER w
            OR customer_birthday IS DISTINCT FROM lag(customer_birthday) OVER w
    )
SELECT
    customer_name, customer_email, (row_number() OVER w)::INTEGER AS version_no,
    customer_address, customer_birthday,
    order_created_date AS valid_from,
    lead(order_created_date) OVER w AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY customer_name, customer_email ORDER BY order_created_date)
