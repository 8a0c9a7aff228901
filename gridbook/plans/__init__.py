"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Each query passes the directory's Parquet tables to an operator or a job. Job output goes to scratch space, so the
data directory is never modified; call the job directly to persist its output. Queries that can be expressed in SQL
have an equivalent in `sql/<name>.sql`.
"""
