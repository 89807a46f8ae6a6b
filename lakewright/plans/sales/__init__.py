"""Unified products and transactions, and the gold marts built on them."""
