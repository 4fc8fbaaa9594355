-- Each feed's orders joined to its masters, repeats included.
SELECT *, 'src1' AS feed FROM src1_orders_wide
UNION ALL BY NAME
SELECT *, 'src2' AS feed
FROM src2_orders_customers JOIN src2_masters_products USING (product_id, craftsman_id)
UNION ALL BY NAME
SELECT *, 'src3' AS feed
FROM src3_orders JOIN src3_craftsmen USING (craftsman_id) JOIN src3_customers USING (customer_id)
UNION ALL BY NAME
SELECT *, 'ext' AS feed FROM ext_orders JOIN ext_customers USING (customer_id)
