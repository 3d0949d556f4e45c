"""Streaming jobs that update tables as responses and files arrive.

Late rows must not be dropped, which rules out watermarks, and without them Spark's state store would grow
unbounded. The streams therefore keep their state in partitioned tables: each micro-batch reads and rewrites only
the affected partitions, using idempotent, order-independent updates. Results are thus independent of batching,
late arrivals, replays and restarts.
"""
