"""Quarterly projections of the updated benchmark, savings rate and savings outcome."""
