"""Structured Streaming jobs that incrementally update stored tables as documents and quotes arrive.

State that is small or bounded by a watermark is kept in Spark's state store. Jobs that accept arbitrarily
late data need the full history as state, so they keep it in their own Parquet tables, and each
micro-batch reads only the partitions that its rows belong to.
"""
