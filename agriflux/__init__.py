"""agriflux: a PySpark engine that ingests, cleans, enriches, checks and publishes farm-sensor readings.

Every step is a ``DataFrame -> DataFrame`` function built from Spark's own operators, so the
same code runs on a laptop in ``local[*]`` mode and on a cluster over a very large landing zone.

Packages:

* ``agriflux.functions`` - column expressions (timestamp rules, missing values, labels).
* ``agriflux.sources``   - readers for the landing folder, the listing and the ledger tables.
* ``agriflux.operators`` - the batch operators (ingest checks, cleaning, enrichment, rollups,
  quality checks, ledger bookkeeping).
* ``agriflux.plans``     - composite jobs (transform, quality report, batch runs, history).
* ``agriflux.sinks``     - partitioned Parquet, summary tables, CSV metric report.
* ``agriflux.streaming`` - the same jobs driven by Structured Streaming.
* ``agriflux.jobs``      - ready-made jobs of ``(spark, tables_dir)`` that read the standard tables.
"""

from agriflux.settings import Settings

__all__ = ["Settings"]
__version__ = "0.1.0"
