-- Revenue, fee and completion counts per day and category.
SELECT
    order_created_date,
    product_type,
    count(*) AS count_order,
    coalesce(sum(product_price), 0)::DECIMAL(22, 2) AS paid_money,
    round(paid_money * 0.1, 2)::DECIMAL(22, 2) AS platform_money,
    count(*) FILTER (order_status = 'done') AS count_order_done,
    count(*) FILTER (order_status != 'done') AS count_order_not_done
FROM ${sales}
WHERE order_created_date IS NOT NULL
GROUP BY order_created_date, product_type
