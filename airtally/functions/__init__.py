"""Row-level formulas, written as Spark SQL expressions.

Each function takes and returns SQL strings, for use in ``selectExpr``, ``where``, ``F.expr`` or
``spark.sql``. Most formulas are applied to nine measures at once, and a SQL string needs only one
JVM call per expression, whereas the Column API needs a dozen per operator.
"""
