"""Streaming jobs that update tables incrementally as files arrive.

Late-arriving rows must never be dropped, so there is no watermark to expire state. Each job
therefore keeps its state in its own partitioned table, and a micro-batch reads and rewrites only
the affected partitions. Results are independent of arrival order, micro-batch boundaries and
restarts.
"""
