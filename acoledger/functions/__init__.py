"""Spark SQL expression builders.

Each builder takes and returns SQL strings, so the same definition works in ``selectExpr``,
``where`` and catalog view definitions, and runs in generated JVM code.
"""
