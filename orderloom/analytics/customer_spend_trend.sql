-- Each customer's spend in every month from their first to their last.
WITH
    sales AS ${sales},
    calendar AS (
        SELECT customer_id,
            unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
        FROM sales
        GROUP BY customer_id
    ),
    months AS (
        SELECT customer_id, strftime(month, '%Y-%m') AS report_period, count(order_id) AS orders,
            coalesce(sum(product_price), 0)::DECIMAL(22, 2) AS paid_money
        FROM calendar LEFT JOIN sales USING (customer_id, month)
        GROUP BY 1, 2
    )
SELECT
    *,
    (paid_money - lag(paid_money) OVER w)::DECIMAL(22, 2) AS change_money,
    (sum(paid_money) OVER (w ROWS 2 PRECEDING))::DECIMAL(22, 2) AS three_month_money,
    (sum(paid_money) OVER w)::DECIMAL(22, 2) AS running_money
FROM months
WINDOW w AS (PARTITION BY customer_id ORDER BY report_period)
