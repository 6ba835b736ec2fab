"""feedlake: ingest, clean, load and query social-media pin events on Spark.

Raw pin records arrive as JSON, either as topic messages (a Kafka-style envelope) or as archived
objects in a bucket. One set of DataFrame transforms validates and cleans them for both batch and
streaming jobs; sinks load the results into a keyed serving table, a wide-column cell table and an
append-only relational table, each safe to retry. Analytical questions run on those tables through
the DataFrame API or Spark SQL.

Subpackages:

- ``functions``: column expressions (follower-count parsing, media folding, JSON encoding, UTC time).
- ``operators``: DataFrame-to-DataFrame steps (record decoding and validation, latest row per key,
  cells, positions, profiling).
- ``sources``: readers for the archive, the topic, the relational source and the keyed table.
- ``sinks``: retry-safe writers for the keyed, wide-column, relational, topic and archive stores.
- ``streaming``: Structured Streaming jobs built from the same transforms.
- ``plans``: the named queries and load jobs, each a function of a table directory.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
