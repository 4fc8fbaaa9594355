-- The dimension rows with a null in their natural key that no order refers to.
SELECT 'craftsman' AS dimension, craftsman_id AS removed_id, load_dttm
FROM d_craftsman ANTI JOIN f_order USING (craftsman_id)
WHERE craftsman_name IS NULL OR craftsman_email IS NULL
UNION ALL
SELECT 'customer', customer_id, load_dttm
FROM d_customer ANTI JOIN f_order USING (customer_id)
WHERE customer_name IS NULL OR customer_email IS NULL
UNION ALL
SELECT 'product', product_id, load_dttm
FROM d_product ANTI JOIN f_order USING (product_id)
WHERE product_name IS NULL OR product_description IS NULL OR product_price IS NULL
