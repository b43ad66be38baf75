"""Incremental jobs on Structured Streaming.

Each job reads landed files (or stored rows) as a file stream, keeps its
progress in a checkpoint folder and updates day-partitioned tables in
``foreachBatch``.  A batch only rewrites the day partitions it touches, and
every write is idempotent, so a replayed batch or a restart after a stop leaves
the same tables as one uninterrupted run, and the same as the batch jobs.
"""
