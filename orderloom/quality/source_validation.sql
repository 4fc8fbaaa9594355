-- The unified rows that fail a rule, with every reason.
SELECT *, concat_ws(
    ',',
    if(craftsman_name || craftsman_email || customer_name || customer_email
        || product_name || product_description || product_price IS NULL, 'missing_key', NULL),
    if(order_created_date IS NULL, 'missing_created_date', NULL),
    if(customer_address || customer_birthday || product_type IS NULL, 'missing_report_field', NULL),
    if(product_price <= 0, 'bad_price', NULL),
    if(order_status IN ('created', 'in progress', 'delivery', 'done'), NULL, 'unknown_status'),
    if(order_completion_date < order_created_date, 'completed_before_created', NULL),
    if(order_status = 'done' AND order_completion_date IS NULL, 'done_without_completion', NULL)
) AS reasons
FROM ${source_union}
WHERE reasons != ''
