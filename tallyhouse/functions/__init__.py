"""Spark SQL expression helpers.

Helpers take and return SQL expression strings for use in ``selectExpr``, ``where`` and
``spark.sql``. The expressions use only built-in functions.
"""
