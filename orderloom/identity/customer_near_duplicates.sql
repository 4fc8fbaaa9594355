-- Pairs with equal birthdays and names at most one edit apart, from comparing all such pairs.
WITH accounts AS ${normalised_accounts}
SELECT
    a.id AS customer_id_a,
    b.id AS customer_id_b,
    (a.name != b.name)::INTEGER AS name_distance,
    coalesce(a.email = b.email, false) AS same_email
FROM accounts a JOIN accounts b ON a.birthday = b.birthday AND a.id < b.id
WHERE abs(length(a.name) - length(b.name)) <= 1 AND list_bool_or([
    left(a.name, kept) = left(b.name, kept)
        AND substr(a.name, kept + 1 + (length(a.name) >= length(b.name))::INTEGER)
            = substr(b.name, kept + 1 + (length(b.name) >= length(a.name))::INTEGER)
    FOR kept IN range(length(a.name) + 1)
])
