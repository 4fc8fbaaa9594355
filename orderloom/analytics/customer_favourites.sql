-- Each customer's leading category and craftsman, and how many share the lead.
WITH
    joined AS ${joined_orders},
    categories AS (
        SELECT customer_id, product_type, count(product_type) AS ordered
        FROM joined
        GROUP BY customer_id, product_type
        QUALIFY ordered = max(ordered) OVER (PARTITION BY customer_id)
    ),
    craftsmen AS (
        SELECT customer_id, craftsman_id, count(*) AS ordered
        FROM joined
        GROUP BY customer_id, craftsman_id
        QUALIFY ordered = max(ordered) OVER (PARTITION BY customer_id)
    )
SELECT *
FROM (SELECT customer_id, count(*) AS orders FROM joined GROUP BY 1)
JOIN (
    SELECT customer_id, min(product_type) AS top_product_category, max(ordered) AS category_orders,
        count(product_type) AS tied_categories
    FROM categories GROUP BY 1
) USING (customer_id)
JOIN (
    SELECT customer_id, min(craftsman_id) AS top_craftsman_id, max(ordered) AS craftsman_orders,
        count(*) AS tied_craftsmen
    FROM craftsmen GROUP BY 1
) USING (customer_id)
