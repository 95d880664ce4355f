"""granula: density clustering and tabular analytics as Spark DataFrame jobs.

The package turns raw tables into feature vectors, clusters them with an exact
DBSCAN built on a bucketed distance self-join and connected components, scores
the clusters, profiles tables and summarises timing logs. Every operator is a
function from DataFrames to DataFrames; the work runs on the executors.

Sub-packages:

- ``sources``: CSV and Parquet readers, append-only log sinks.
- ``functions``: column expressions (strict number parsing, distances).
- ``operators``: cleaning, profiling, features, distance join, graph,
  DBSCAN, cluster scores and run-log analytics.
- ``plans``: end-to-end jobs over the song, point and run-log tables.
- ``streaming``: Structured Streaming versions of the ingest and log jobs.
"""

__version__ = "0.1.0"
