"""Row-level rules, written as Spark SQL expressions.

Each rule takes SQL expression strings (usually column names) and returns a SQL expression string. The same
definition works in `selectExpr`, `where`, catalog views and saved ML pipelines, and always runs in the JVM.
"""
