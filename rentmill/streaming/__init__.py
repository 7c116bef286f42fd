"""Streaming jobs that read inputs incrementally and update tables after every micro-batch.

Crawler log rows can be duplicated or arrive hours late, and a late row can change an earlier
result, so no watermark would be safe and a state store would grow without bound. Instead, each job
appends the records it needs to a :class:`~rentmill.streaming.runner.StateTable` and recomputes the
keys affected by a batch, using the same operators as the batch jobs. Processing a batch is
idempotent, which gives exactly-once results across restarts. State and output tables are
partitioned by city and by day or key, so the cost of a batch depends on the partitions it affects,
not on the total table size.
"""
