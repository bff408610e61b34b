"""Structured Streaming jobs.

Rows can arrive weeks late and must never be dropped, which rules out watermarks. State that would otherwise grow
unbounded is therefore kept in partitioned tables instead of on the executors: each micro-batch is appended to a
batch log under its id, and only the affected results are recomputed. Results that grow with the log are stored as
changelogs, and batches are merged by tiered compaction, so the number of rows that a batch writes does not depend on
how many came before it. Every step is idempotent, so the results do not depend on arrival order, batch boundaries
or restarts.

Each job has a ``start`` function that takes streaming DataFrames from any source.
"""
