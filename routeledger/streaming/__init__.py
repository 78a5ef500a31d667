"""Structured Streaming versions of the jobs with continuously arriving feeds.

Rows may be redelivered or arrive arbitrarily late and must still be counted exactly once. Watermarks cannot guarantee
that, so the streams retain every key seen. On a cluster, use the RocksDB state store to keep this state on disk.
"""
