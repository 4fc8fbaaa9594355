-- Dated versions of each craftsman's address and birthday.
WITH
    sightings AS (
        SELECT DISTINCT ON (craftsman_name, craftsman_email, order_created_date) *
        FROM (FROM src1_orders_wide UNION ALL BY NAME FROM ext_orders)
        WHERE COLUMNS(['craftsman_name', 'craftsman_email', 'order_created_date']) IS NOT NULL
        ORDER BY craftsman_address DESC NULLS LAST, craftsman_birthday DESC NULLS LAST
    ),
    changes AS (
        SELECT * FROM sightings
        WINDOW w AS (PARTITION BY craftsman_name, craftsman_email ORDER BY order_created_date)
        QUALIFY row_number() OVER w = 1
            OR craftsman_address IS DISTINCT FROM lag(craftsman_address) OVER w
            OR craftsman_birthday IS DISTINCT FROM lag(craftsman_birthday) OVER w
    )
SELECT
    craftsman_name, craftsman_email, (row_number() OVER w)::INTEGER AS version_no,
    craftsman_address, craftsman_birthday,
    order_created_date AS valid_from,
    lead(order_created_date) OVER w AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY craftsman_name, craftsman_email ORDER BY order_created_date)
