"""Named queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Queries that write tables, models or streaming state use a new directory under ``spark.checkpoint.dir``.
Where a module's queries can be expressed in SQL, ``<module>_sql.py`` provides DuckDB reference queries for the tests.
"""
