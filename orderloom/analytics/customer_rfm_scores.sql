-- Scores from 1 to 5 by the share of customers who are strictly worse.
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY paid_money) - 1) // count(*) OVER ())::INTEGER AS money_score
FROM ${recency_frequency_money}
