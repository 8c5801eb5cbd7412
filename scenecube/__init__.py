"""Spark jobs for Level-1C satellite scene catalogs, image cubes and patch time series.

The package is organised by role:

- ``functions``: column expressions (name parsing, georeference, array crops, hashes).
- ``sources``: readers that turn raw tables (listings, XML, rasters, logs, zip
  directories) into typed DataFrames.
- ``operators``: DataFrame transformations (catalogs, cubes, patches, reports).
- ``plans``: whole jobs and the per-query entry functions taking ``(spark, data_dir)``.
- ``streaming``: the incremental cube ingest as a Structured Streaming query.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
