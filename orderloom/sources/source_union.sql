-- The distinct unified rows of all feeds.
SELECT DISTINCT * EXCLUDE (feed) FROM ${feed_rows}
