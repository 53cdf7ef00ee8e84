"""Structured Streaming jobs.

Each job reads a source table's Parquet files as they arrive and writes its tables and checkpoint
to the target folder, from which it resumes after a restart. Late rows are never dropped, so there
are no watermarks and state grows with the number of keys.
"""
