"""The jobs, grouped by business area.

Each job is a pure function from input DataFrames to a result DataFrame.
Next to it sits a ``<name>_job(spark, root)`` function that reads the raw
tables from ``root`` with their declared schemas and runs it, and, where
the result can be stated in SQL, a ``<NAME>_SQL`` constant over the raw
tables that the tests run in DuckDB to check the Spark job.
"""
