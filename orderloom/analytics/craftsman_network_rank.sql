-- Twenty PageRank iterations over both sides of the graph of who orders from whom.
WITH RECURSIVE
    links AS (SELECT craftsman_id, customer_id, count(*) AS weight FROM f_order GROUP BY ALL),
    arcs AS (
        SELECT *, weight / sum(weight) OVER (PARTITION BY source) AS share
        FROM (
            SELECT 'seller ' || craftsman_id AS source, 'buyer ' || customer_id AS target, weight
            FROM links
            UNION ALL
            SELECT 'buyer ' || customer_id, 'seller ' || craftsman_id, weight FROM links
        )
    ),
    scores(iteration, node, score, start) AS (
        SELECT 0, source, 1 / count(*) OVER (), 1 / count(*) OVER () FROM arcs GROUP BY source
        UNION ALL
        SELECT iteration + 1, target, 0.15 * start + 0.85 * sum(score * share), start
        FROM scores JOIN arcs ON node = source
        WHERE iteration < 20
        GROUP BY iteration, target, start
    )
SELECT craftsman_id, count(*) AS customers, sum(weight)::BIGINT AS orders, score
FROM links JOIN scores ON node = 'seller ' || craftsman_id AND iteration = 20
GROUP BY craftsman_id, score
