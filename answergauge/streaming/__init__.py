"""Structured Streaming jobs that read source Parquet files from landing directories.

Late data is always accepted, since a correction may arrive weeks after its event. A watermark would
drop such rows, and without one Spark's state store would grow without bound on the executors. State
is therefore kept in stored tables, which each micro-batch updates idempotently.
"""
