"""bestshelf: best-seller listing ETL on Spark.

Turns captured listing pages and earlier CSV exports into analysis-ready
tables: category resolution, HTML item extraction with a rejects table,
keyword labelling, JSON / CSV / Snappy Parquet export, and a
minute-partitioned Parquet lake with verification and analytics on top.

Subpackages:

* ``sources``   -- readers for the raw tables, captured pages, export lines,
  CSV / JSON / Parquet files and Parquet footers.
* ``functions`` -- ``Column -> Column`` building blocks (safe names, URLs,
  price parsing, missing tokens, keyword labels, snapshot paths).
* ``operators`` -- ``DataFrame -> DataFrame`` steps (extraction, category
  resolution, landing, sinks, reconciliation, analytics, sketches).
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of the landing and
  extraction jobs.
"""

__version__ = "0.1.0"
