"""Incremental versions of the warehouse reports and schedule state,
maintained with Structured Streaming while rows arrive."""
