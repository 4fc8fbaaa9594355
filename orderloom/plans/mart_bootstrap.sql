-- The columns of the report and the load log after a first run.
WITH
    report AS (SELECT 0::BIGINT AS id, * FROM ${mart_full_build}),
    described AS (
        SELECT
            row_number() OVER ()::INTEGER AS position,
            column_name,
            replace(lower(column_type), 'varchar', 'string') AS data_type,
            column_name = 'median_time_order_completed' AS nullable
        FROM (DESCRIBE SELECT 0::BIGINT AS id, * FROM ${mart_full_build})
    )
SELECT
    'report' AS table_name,
    *,
    (SELECT count(*) FROM report) AS row_count,
    if(nullable, (SELECT count(*) FROM report WHERE median_time_order_completed IS NULL), 0)
        AS null_count
FROM described
UNION ALL VALUES
    ('load_log', 1, 'id', 'bigint', false, 1, 0),
    ('load_log', 2, 'load_dttm', 'timestamp_ntz', false, 1, 0)
