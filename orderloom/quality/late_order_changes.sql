-- Late and restating orders per load day.
WITH loaded AS (
    SELECT
        customer_id,
        load_dttm::DATE AS load_date,
        strftime(order_created_date, '%Y-%m') AS period,
        period < strftime(load_date - 1, '%Y-%m') AS restates,
        CASE order_status
            WHEN 'created' THEN load_date - order_created_date
            WHEN 'done' THEN load_date - order_completion_date
        END AS lag_days
    FROM f_order
    WHERE order_created_date IS NOT NULL
)
SELECT
    load_date,
    count(*) AS orders,
    count(*) FILTER (restates) AS restating_orders,
    count(DISTINCT (customer_id, period)) FILTER (restates) AS restated_cells,
    min(period) FILTER (restates) AS oldest_period,
    count(*) FILTER (lag_days > 1) AS late_orders,
    max(lag_days)::INTEGER AS max_lag_days
FROM loaded
GROUP BY load_date
