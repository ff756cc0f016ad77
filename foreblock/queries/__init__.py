"""Built-in reports that run on a directory of Parquet tables with default parameters.

Each report takes ``(spark, data_dir)`` and returns a DataFrame. The input tables are defined in
:data:`foreblock.sources.tables.SCHEMAS`. Reports that run a full job use new directories in the session's shared
scratch space; to persist the output, call the job in :mod:`foreblock.plans` or :mod:`foreblock.streaming` directly.

Each module's ``<module>_sql`` counterpart provides equivalent DuckDB queries for the reports expressible in SQL.
"""
