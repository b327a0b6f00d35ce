"""Structured Streaming versions of the incremental jobs.

Every query keeps its progress in a checkpoint folder, so a stopped query restarts where it
left off without losing or double-counting rows. Aggregations that Spark can hold in its
state store (counts, sums, extremes) use the built-in stateful aggregation; upserts use
``foreachBatch`` to merge each micro-batch into a table whose states are written beside
each other (``sources.versioned``) and named by batch id, so replaying a batch after a
failure rewrites the same state.
"""
