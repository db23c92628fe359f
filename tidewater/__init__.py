"""tidewater: batch and incremental ETL on stock Apache Spark.

The package is a set of DataFrame-in, DataFrame-out operators (``operators``),
column helpers (``functions``), readers and writers (``sources``), incremental
Structured Streaming jobs (``streaming``) and the named end-to-end jobs built
from them (``plans``).  Nothing here collects table data to the driver.
"""

__all__ = ["session", "tables"]
