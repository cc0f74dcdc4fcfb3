"""Ready-to-run jobs: each reads a folder of Parquet tables and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds ``<table>.parquet``;
parameters have the defaults of the dashboard's standard report.  SQL
constants beside a job state the same result in plain SQL over views named
after the tables; the test suite runs them on DuckDB as an independent check.
"""
