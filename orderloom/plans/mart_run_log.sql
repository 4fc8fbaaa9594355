-- Five runs from an empty log, each over the rows loaded by its time.
WITH RECURSIVE
    schedule(run_no, run_time) AS (
        VALUES (1, TIMESTAMP '2024-10-01 06:00:00'), (2, TIMESTAMP '2024-11-01 06:00:00'),
            (3, TIMESTAMP '2024-11-01 18:00:00'), (4, TIMESTAMP '2024-11-15 06:00:00'),
            (5, TIMESTAMP '2024-11-15 18:00:00')
    ),
    stamped AS (
        SELECT *,
            greatest(craftsman_load_dttm, customer_load_dttm, product_load_dttm) AS dimension_stamp,
            greatest(dimension_stamp, load_dttm) AS stamp
        FROM ${joined_orders}
    ),
    runs(run_no, watermark, delta_orders, delta_customers, logged_dttm) AS (
        SELECT 0, TIMESTAMP '1900-01-01', 0::BIGINT, 0::BIGINT, NULL::TIMESTAMP
        UNION ALL
        SELECT
            schedule.run_no,
            if(runs.run_no = 1, logged_dttm, greatest(watermark, logged_dttm)) AS since,
            count(order_id), count(DISTINCT customer_id), coalesce(max(dimension_stamp), run_time)
        FROM runs
        JOIN schedule ON schedule.run_no = runs.run_no + 1
        LEFT JOIN stamped ON stamp <= run_time AND stamp > greatest(watermark, logged_dttm)
        GROUP BY schedule.run_no, run_time, since
    ),
    accepted AS (
        SELECT run_no
        FROM schedule JOIN stamped ON stamp <= run_time
        WHERE COLUMNS('^customer_|^report_period') IS NOT NULL
        GROUP BY run_no, customer_id, report_period
        HAVING count(product_type) > 0 AND abs(avg(product_price)) < 99999999.995
    )
SELECT
    run_no, run_time, watermark, delta_orders, delta_customers, logged_dttm,
    (SELECT count(*) FROM accepted WHERE accepted.run_no = runs.run_no) AS report_rows,
    'incremental load success' AS load_status
FROM runs JOIN schedule USING (run_no)
