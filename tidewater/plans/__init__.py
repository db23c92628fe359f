"""Named end-to-end jobs over the raw tables.

Every job is a function ``(spark, data_dir) -> DataFrame`` that reads the raw
tables it needs from ``data_dir`` and returns its result as a lazy DataFrame
(jobs that maintain tables write them first and return the table read back).
Where the result can be stated in SQL, a module-level constant beside the job
holds that statement for DuckDB over the same tables, used by the tests as an
independent check.
"""
