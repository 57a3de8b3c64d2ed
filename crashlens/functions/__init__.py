"""Spark SQL expression builders.

Each takes and returns SQL strings for use in `selectExpr`, `where` or `pyspark.sql.functions.expr`.
A string reaches the JVM in one call, whereas a `Column` takes several calls per operator, which
adds seconds for tables and models this wide. All expressions run as generated JVM code.
"""
