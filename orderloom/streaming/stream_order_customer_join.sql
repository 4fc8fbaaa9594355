-- The distinct unified rows of the external feed.
SELECT DISTINCT * FROM ext_orders JOIN ext_customers USING (customer_id)
