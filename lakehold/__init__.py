"""lakehold: load, audit and route a retail data lake with Spark.

The package turns raw CSV and Parquet drops into partitioned Parquet
tables (in batch or incrementally), registers them in the Spark catalog,
audits them (row counts, duplicate keys, per-partition reconciliation,
JSON report messages) and classifies large collections of image files
with a caller-supplied model, logging every label and moving each file
into prefix and class folders.

Everything is expressed with Spark's DataFrame, SQL and Structured
Streaming APIs; Python runs inside tasks only where a model or a file
move needs it.

Subpackages:

- ``sources``: readers (CSV, Parquet, binary files, file manifests,
  catalog tables) and the declared schemas of the lake's tables.
- ``functions``: column expressions (sales date parts, URI and file-name
  parts, routing destinations, JSON report text).
- ``operators``: reusable DataFrame operators (counts, duplicate checks,
  reconciliation, newest-row lookups, sketches, writers, classification,
  file relocation).
- ``plans``: end-to-end jobs over the lake's tables.
- ``streaming``: incremental ingest and streaming classification.
- ``workspace``: run folders under the session's checkpoint directory.
- ``tuning``: session settings sized for the data a job reads.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "tuning", "workspace"]
