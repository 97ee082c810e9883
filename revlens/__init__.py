"""revlens: revenue, usage, support and query-log analytics as Spark jobs.

Layers, from the bottom up:

* ``revlens.functions`` - column helpers (date boundaries, money, text, versions).
* ``revlens.sources``   - table readers, CSV readers, table writers and JSON export.
* ``revlens.operators`` - DataFrame-to-DataFrame transformations: staging, marts,
  incremental loads, metrics, data-quality rules, query-log scoring, column matching.
* ``revlens.plans``     - runnable jobs that read a folder of parquet tables.
* ``revlens.streaming`` - Structured Streaming versions of the continuous jobs.
"""

__version__ = "0.1.0"
