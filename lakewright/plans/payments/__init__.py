"""Merchant payments: loading, cleaning, summaries, quality checks and reports."""
