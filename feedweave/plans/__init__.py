"""End-to-end jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``<name>.parquet`` per table, and returns a DataFrame.  Jobs that must leave a
table behind (compacted logs, feed tables, run folders, stream sinks) write it
below the session's ``spark.checkpoint.dir`` and return what they wrote, read
back.  Module-level ``*_SQL`` constants state the same result in plain SQL over
the same tables; the test suite runs them in DuckDB as an independent check.
"""
