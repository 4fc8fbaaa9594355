-- Every order after a whole load, with the columns of whichever dimension rows it has.
WITH
    craftsmen AS (SELECT * EXCLUDE (action, load_dttm) FROM ${merge_craftsman_dim}),
    products AS (SELECT * EXCLUDE (action, load_dttm) FROM ${merge_product_dim}),
    customers AS (SELECT * EXCLUDE (action, load_dttm) FROM ${merge_customer_dim})
SELECT *
FROM (
    WITH
        d_craftsman AS (FROM craftsmen),
        d_product AS (FROM products),
        d_customer AS (FROM customers)
    FROM ${merge_order_fact}
)
LEFT JOIN craftsmen USING (craftsman_id)
LEFT JOIN products USING (product_id)
LEFT JOIN customers USING (customer_id)
