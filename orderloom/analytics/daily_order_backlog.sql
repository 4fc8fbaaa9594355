-- The orders open at the end of each day, found by looking at every order on every day.
WITH
    usable AS (
        FROM ${sales} WHERE order_created_date IS NOT NULL AND (days IS NULL OR days >= 0)
    ),
    calendar AS (
        SELECT unnest(
            generate_series(min(order_created_date), max(order_created_date), INTERVAL 1 DAY)
        )::DATE AS report_date
        FROM usable
    ),
    states AS (
        SELECT *, report_date >= order_created_date
            AND (order_completion_date IS NULL OR report_date < order_completion_date) AS is_open
        FROM usable, calendar
    )
SELECT
    product_type,
    report_date,
    count(*) FILTER (order_created_date = report_date) AS opened,
    count(*) FILTER (order_completion_date = report_date) AS completed,
    count(*) FILTER (is_open) AS open_orders,
    coalesce(sum(product_price) FILTER (is_open), 0)::DECIMAL(22, 2) AS open_money
FROM states
GROUP BY product_type, report_date
