-- Each cluster's most recently loaded usable details, and its sales.
WITH
    members AS (
        SELECT *, row_number() OVER (ORDER BY load_dttm DESC, customer_id) AS turn
        FROM d_customer JOIN ${customer_identity_clusters} USING (customer_id)
    )
SELECT
    cluster_id,
    accounts,
    arg_min(customer_name, turn) FILTER (trim(customer_name, ' ') != '') AS customer_name,
    arg_min(customer_address, turn) FILTER (trim(customer_address, ' ') != '') AS customer_address,
    arg_min(customer_birthday, turn) FILTER (customer_birthday != DATE '1900-01-01')
        AS customer_birthday,
    arg_min(customer_email, turn) FILTER (trim(customer_email, ' ') != '') AS customer_email,
    count(order_id) AS orders,
    coalesce(sum(product_price), 0)::DECIMAL(22, 2) AS paid_money
FROM members LEFT JOIN ${sales} USING (customer_id)
GROUP BY cluster_id, accounts
