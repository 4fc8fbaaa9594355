-- The customer months that the report cannot take.
SELECT customer_id, report_period, count_order, violations
FROM ${report_candidates}
WHERE violations != ''
