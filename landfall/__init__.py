"""landfall: batch and streaming ingestion of sales data on Apache Spark.

The package turns raw inputs of a sales-ingestion system (JSON sales messages,
exported CSV lines, landing-folder Parquet exports and their object-store
notifications, and the load audit log) into typed tables, dead-letter tables,
windowed totals, audit records, dated archives and data-quality reports.

Layout:

* ``functions``  column expressions (message validation, CSV field splitting,
  path and time helpers).
* ``sources``    readers for the input tables, message streams and folders.
* ``operators``  DataFrame -> DataFrame transforms (routing, windows, CSV load,
  landing-folder logic, audit analytics, shop-table checks).
* ``sinks``      table writes: append, atomic replace, truncate, archives.
* ``plans``      runnable jobs and reports over a folder of input tables.
* ``streaming``  Structured Streaming jobs (append, dead letters, windows,
  deduplication, running counts, trigger suppression).

``python -m landfall --list`` lists the jobs that run over a tables folder.
"""

__version__ = "0.1.0"
