-- Each month's active customers by where they came from, and those lost.
WITH
    active AS (
        SELECT DISTINCT customer_id, date_trunc('month', order_created_date)::DATE AS month
        FROM f_order
        WHERE order_created_date IS NOT NULL
    ),
    calendar AS (
        SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
        FROM active
    ),
    histories AS (
        SELECT list(month) AS months, min(month) AS first FROM active GROUP BY customer_id
    ),
    states AS (
        SELECT month, first, month IN months AS now,
            (month - INTERVAL 1 MONTH)::DATE IN months AS before
        FROM calendar JOIN histories ON first <= month
    )
SELECT
    strftime(month, '%Y-%m') AS report_period,
    count(*) FILTER (now) AS active_customers,
    count(*) FILTER (month = first) AS new_customers,
    count(*) FILTER (now AND before) AS retained_customers,
    count(*) FILTER (now AND NOT before AND month > first) AS returned_customers,
    count(*) FILTER (before AND NOT now) AS lost_customers
FROM states
GROUP BY month
