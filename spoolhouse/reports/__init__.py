"""Read-only reports.

Each report is a DataFrame transformation, followed by a ``(spark, folder)`` entry point that runs
it on a folder of Parquet tables. The ``*_sql`` modules define equivalent queries in plain SQL
(DuckDB dialect), and the tests compare the two.
"""
