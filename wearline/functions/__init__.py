"""Builders for row-level Spark SQL expressions.

Each function takes SQL expression strings and returns one for use in ``selectExpr``, ``where`` or ``expr``.
Readings have about thirty columns, and a SQL string needs one JVM call per column, whereas a
``Column`` tree needs several calls per node.
"""
