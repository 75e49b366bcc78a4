"""Structured Streaming versions of the ingest and weekly jobs.

Sources are folders of Parquet files that grow as deliveries arrive.  Each job keeps its state
in Spark's checkpointed state store (per-cell latest deliveries, per-day kept reports), and its
sink is a keyed changelog table: every micro-batch writes the rows it changed into its own
``batch_id`` partition, replacing that partition if the batch is replayed after a failure, and
readers take the newest row per key.  A stop and restart therefore neither loses nor repeats
rows, and late rows of any age are accepted (there is no watermark).
"""
