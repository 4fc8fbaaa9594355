-- Clusters from the transitive closure of shared emails, and shared names with birthdays.
WITH RECURSIVE
    accounts AS ${normalised_accounts},
    links AS (
        SELECT a.id AS source, b.id AS target FROM accounts a JOIN accounts b USING (email)
        UNION
        SELECT a.id, b.id FROM accounts a JOIN accounts b USING (name, birthday)
    ),
    reach(customer_id, reached) AS (
        SELECT id, id FROM accounts
        UNION
        SELECT customer_id, target FROM reach JOIN links ON reached = source
    )
SELECT customer_id, min(reached) AS cluster_id, count(*) AS accounts FROM reach GROUP BY customer_id
