"""Structured Streaming jobs that process the feeds.

Late rows are never dropped, and results are independent of batch boundaries and restarts. Messages
are deduplicated by key using Spark's state store. Each job writes its output tables to its own
store and commits each micro-batch together with its batch ID.
"""
