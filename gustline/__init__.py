"""gustline: Spark jobs for wind-fleet sensor telemetry.

The package validates landing CSV feeds, cleans each turbine's time series
(deduplication, bounded forward fill, physical limits, sigma or IQR outlier
handling), summarises output per turbine and day, flags turbine-days whose
output departs from their own recent history, and merges the results into
date-partitioned Parquet stores, in batch or as a stream.

Every operator is a ``DataFrame -> DataFrame`` function with no action inside;
only the modules in ``plans`` and ``streaming`` write anything.
"""

__all__ = ["schema", "functions", "operators", "sources", "plans", "streaming", "jobs"]
