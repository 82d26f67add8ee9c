"""Structured Streaming jobs that incrementally update stored tables.

Input micro-batches are expected in arrival order. Results are independent of micro-batch
boundaries, and a job can be stopped at any point and restarted without data loss or duplicates.

State bounded by a watermark or by the number of securities is kept in Spark's state store. A job
that must accept arbitrarily late bars keeps its state in its own date-partitioned table instead,
and reads only the partitions affected by each micro-batch.
"""
