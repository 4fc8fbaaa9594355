-- What each pair of feeds has in common.
WITH
    feeds AS ${feed_rows},
    whole_rows AS (SELECT DISTINCT feed, row(*COLUMNS(* EXCLUDE (feed))) AS item FROM feeds),
    order_keys AS (
        SELECT DISTINCT feed, row(*COLUMNS('_(name|email|description|price|created_date)$')) AS item
        FROM feeds
        WHERE COLUMNS('_(name|email|description|price|created_date)$') IS NOT NULL
    ),
    names AS (SELECT unnest(['ext', 'src1', 'src2', 'src3']) AS name)
SELECT
    a.name AS feed_a,
    b.name AS feed_b,
    (SELECT count(*) FROM order_keys WHERE feed = a.name) AS orders_a,
    (SELECT count(*) FROM order_keys WHERE feed = b.name) AS orders_b,
    (SELECT count(*) - count(DISTINCT item) FROM order_keys WHERE feed IN (a.name, b.name))
        AS shared_orders,
    (SELECT count(*) - count(DISTINCT item) FROM whole_rows WHERE feed IN (a.name, b.name))
        AS identical_rows
FROM names a JOIN names b ON a.name < b.name
