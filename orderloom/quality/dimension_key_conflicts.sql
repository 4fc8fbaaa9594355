-- The natural keys that arrive in several versions.
WITH
    unified AS ${source_union},
    versions(dimension, key_name, key_detail, key_price, versions, target_rows) AS (
        SELECT 'product', product_name, product_description, product_price,
            count(DISTINCT row(u.product_type)), count(DISTINCT d.product_id)
        FROM unified u
        LEFT JOIN d_product d USING (product_name, product_description, product_price)
        WHERE product_price IS NOT NULL
        GROUP BY ALL
        UNION ALL
        SELECT 'craftsman', craftsman_name, craftsman_email, NULL,
            count(DISTINCT (u.craftsman_address, u.craftsman_birthday)),
            count(DISTINCT d.craftsman_id)
        FROM unified u LEFT JOIN d_craftsman d USING (craftsman_name, craftsman_email)
        GROUP BY ALL
        UNION ALL
        SELECT 'customer', customer_name, customer_email, NULL,
            count(DISTINCT (u.customer_address, u.customer_birthday)), count(DISTINCT d.customer_id)
        FROM unified u LEFT JOIN d_customer d USING (customer_name, customer_email)
        GROUP BY ALL
    )
SELECT *, if(target_rows > 0, 'fails', 'inserts_twins') AS outcome
FROM versions
WHERE versions > 1 AND key_name IS NOT NULL AND key_detail IS NOT NULL
