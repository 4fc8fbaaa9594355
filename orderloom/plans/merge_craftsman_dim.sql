-- The craftsmen after the merge. The ids of inserted rows are one valid choice among many.
WITH incoming AS (
    SELECT DISTINCT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email
    FROM ${source_union}
    QUALIFY craftsman_name IS NULL OR craftsman_email IS NULL OR 1 = row_number() OVER (
        PARTITION BY craftsman_name, craftsman_email
        ORDER BY order_created_date DESC NULLS LAST,
            craftsman_address DESC NULLS LAST, craftsman_birthday DESC NULLS LAST
    )
)
SELECT
    craftsman_id, incoming.*, TIMESTAMP '2025-01-01 05:00:00' AS load_dttm, 'updated' AS action
FROM incoming JOIN d_craftsman USING (craftsman_name, craftsman_email)
UNION ALL
SELECT *, 'kept' FROM d_craftsman ANTI JOIN incoming USING (craftsman_name, craftsman_email)
UNION ALL
SELECT
    (SELECT coalesce(max(craftsman_id), 0) FROM (FROM d_craftsman UNION ALL BY NAME FROM f_order))
        + row_number() OVER (ORDER BY incoming),
    *, TIMESTAMP '2025-01-01 05:00:00', 'inserted'
FROM incoming ANTI JOIN d_craftsman USING (craftsman_name, craftsman_email)
