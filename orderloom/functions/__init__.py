"""Column expressions for dates, money, order statuses and text, using only Spark built-ins."""
