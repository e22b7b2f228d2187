"""Cast raw feeds to typed columns. Staging does not add, drop or merge rows."""
