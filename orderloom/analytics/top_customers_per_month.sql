-- The ten highest-spending customers of each month.
SELECT
    report_period,
    (row_number() OVER (w ORDER BY sum(product_price) DESC, customer_id))::INTEGER AS place,
    customer_id,
    customer_name,
    count(*) AS orders,
    sum(product_price)::DECIMAL(22, 2) AS paid_money,
    paid_money::DOUBLE / nullif(sum(paid_money) OVER w, 0)::DOUBLE AS month_share
FROM ${sales} JOIN d_customer USING (customer_id)
WHERE report_period IS NOT NULL AND product_price IS NOT NULL
GROUP BY report_period, customer_id, customer_name
WINDOW w AS (PARTITION BY report_period)
QUALIFY place <= 10
