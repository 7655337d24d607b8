"""Named queries over a directory of retail tables, each a function of ``(spark, data_dir)``.

Each query applies operators and jobs to the tables. Any output is written to a new directory under
``spark.checkpoint.dir``. Queries expressible in SQL have a matching ``*_SQL`` constant in DuckDB's
dialect, which the tests use as an independent reference implementation.
"""
