"""Reusable column expressions and small DataFrame helpers: exact rounding,
counted orders and line totals, JSON payload coercion, Unicode trimming,
size-checked joins and ordered buckets."""
