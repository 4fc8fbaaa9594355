"""Batch jobs for the warehouse load, the customer report and their maintenance."""
