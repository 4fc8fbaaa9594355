"""Reading extracts and warehouses, and publishing tables."""
