-- Every customer month with its favourites, and the columns that keep it out of the report.
WITH
    counted AS ${joined_orders},
    categories AS (
        SELECT DISTINCT ON (customer_id, report_period)
            customer_id AS buyer, report_period AS period, product_type AS top_product_category
        FROM counted
        GROUP BY customer_id, report_period, product_type
        ORDER BY count(product_type) DESC, product_type
    ),
    craftsmen AS (
        SELECT DISTINCT ON (customer_id) customer_id, craftsman_id AS top_craftsman_id
        FROM counted
        GROUP BY customer_id, craftsman_id
        ORDER BY count(*) DESC, craftsman_id
    )
SELECT
    * EXCLUDE (buyer, period),
    concat_ws(
        ',',
        if(abs(avg_price_order) < 100000000, NULL, 'avg_price_order'),
        if(customer_address IS NULL, 'customer_address', NULL),
        if(customer_birthday IS NULL, 'customer_birthday', NULL),
        if(customer_email IS NULL, 'customer_email', NULL),
        if(customer_name IS NULL, 'customer_name', NULL),
        if(paid IS NULL, 'customer_paid_money', NULL),
        if(abs(round(paid * 0.1, 2)) < 10000000000000, NULL, 'platform_received_money'),
        if(report_period IS NULL, 'report_period', NULL),
        if(top_product_category IS NULL, 'top_product_category', NULL)
    ) AS violations
FROM ${customer_months}
JOIN craftsmen USING (customer_id)
JOIN categories ON buyer = customer_id AND period IS NOT DISTINCT FROM report_period
