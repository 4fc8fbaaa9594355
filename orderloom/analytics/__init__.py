"""Analytics beyond the monthly customer report. A sale is an order joined to its product."""
