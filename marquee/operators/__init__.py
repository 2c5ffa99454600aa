"""Reusable relational building blocks: totals, ranking, skew-aware joins, sketches."""
