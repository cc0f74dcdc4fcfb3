"""Structured Streaming forms of the stock ledger, revenue totals and access counts."""
