"""Jobs and reports, each a function `(spark, export_dir, store_dir=None, *, options)`.

Reports are read-only. Jobs also write their tables to `store_dir` (a scratch directory by default)
and return rows describing the outcome. A function may have an adjacent `.sql` file of the same name
that defines its expected result as a DuckDB query.
"""
