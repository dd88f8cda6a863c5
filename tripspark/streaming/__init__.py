"""Structured Streaming jobs.

Every job reads a folder of appended Parquet files with a fixed schema, keeps
its progress (and any aggregation state) in a checkpoint folder, and writes
each micro-batch with ``foreachBatch`` into a partition named by the batch id,
overwriting only that partition. A batch replayed after a restart therefore
replaces its own earlier output instead of duplicating it, which makes the
sinks exactly-once together with the checkpoint.
"""
