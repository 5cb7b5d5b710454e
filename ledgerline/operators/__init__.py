"""Reusable DataFrame operators: relational picks, table contracts, metric models, search, sketches."""
