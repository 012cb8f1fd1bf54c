"""basketry: customer and text analytics for an online shop, written as Spark jobs.

The package turns the shop's raw exports (users, products, order lines, raw order
CSV files and a text feed) into customer profiles, revenue rollups, data quality
reports and word statistics, in batch and as Structured Streaming jobs.

Layout:

* ``functions`` - column expressions (text splitting, money in cents, seeded draws,
  CSV field parsing).
* ``sources`` - fixed schemas, table readers, CSV and text-file sources and sinks,
  and the shared work folder.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (pricing, profiles,
  rollups, quality checks, word counts, sketches, segmentation, order CSV parsing,
  synthetic data).
* ``plans`` - end-to-end jobs over a data folder, one per published query.
* ``streaming`` - incremental jobs with checkpoints.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
