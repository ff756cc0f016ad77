"""Predictive IP blacklisting on Apache Spark.

``functions``  column expressions: addresses, log lines, recency weights, vectors
``operators``  DataFrame transformations: windows, scores, rankings, models, backtests
``sources``    readers, writers and restartable tables
``plans``      end-to-end batch jobs, from input directories to output directories
``streaming``  Structured Streaming jobs over the live feed
``queries``    predefined reports over a directory of Parquet tables
"""

from foreblock.schedule import Schedule

__all__ = ["Schedule"]
__version__ = "0.1.0"
