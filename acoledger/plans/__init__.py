"""Transformation logic, organized into one package per domain.

In each package, the regular modules contain DataFrame transformations, ``queries`` contains
the jobs that run on an input folder, and each ``.sql`` file is the DuckDB equivalent of one
job. ``ledger`` wires the transformations together and ``build`` publishes the results.
"""
