-- The orders that a merge updates, by status before and after.
WITH moves AS (
    SELECT
        stored.order_status AS old_status,
        merged.order_status AS new_status,
        stored.order_completion_date IS DISTINCT FROM merged.order_completion_date AS redated,
        ['created', 'in progress', 'delivery', 'done'] AS lifecycle,
        list_position(lifecycle, new_status) - list_position(lifecycle, old_status) AS steps
    FROM ${merge_order_fact} AS merged JOIN f_order AS stored USING (order_id)
    WHERE action = 'updated'
)
SELECT
    old_status,
    new_status,
    count(*) AS orders,
    count(*) FILTER (redated) AS completion_changed,
    CASE
        WHEN old_status IS NOT DISTINCT FROM new_status THEN 'same'
        WHEN steps > 0 THEN 'forward'
        WHEN steps < 0 THEN 'backward'
        ELSE 'other'
    END AS direction
FROM moves
GROUP BY old_status, new_status, steps
