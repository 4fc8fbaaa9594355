"""Structured Streaming versions of the load and report jobs, using file sources.

Late data is always accepted, so no stream uses a watermark and state is kept on disk in RocksDB.
"""
