"""Data quality checks for the source data and the tables derived from it.

Each check takes a ledger and returns rows with a ``severity``: 'error' when results cannot
be trusted, 'warn' when manual review is needed, and null for rows that only report a total.
"""
