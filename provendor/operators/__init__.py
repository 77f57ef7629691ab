"""Procurement analyses implemented as DataFrame transformations.

Operators tolerate rows that violate the declared constraints, count duplicate rows once, and assume that a table may be
heavily skewed towards one supplier, order or receipt. Windows and arrays therefore only span rows that have been
pre-aggregated to one per day, month or value.
"""
