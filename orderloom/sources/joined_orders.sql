-- Orders that have all three dimension rows.
SELECT *
FROM ${sales}
JOIN (SELECT * RENAME (load_dttm AS craftsman_load_dttm) FROM d_craftsman) USING (craftsman_id)
JOIN (SELECT * RENAME (load_dttm AS customer_load_dttm) FROM d_customer) USING (customer_id)
