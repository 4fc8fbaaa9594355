-- The fully joined orders with a stamp after the watermark.
SELECT *
FROM ${joined_orders}
WHERE greatest(*COLUMNS('load_dttm')) > TIMESTAMP '2024-11-01 05:00:00'
