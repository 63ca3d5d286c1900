"""Streaming jobs that incrementally update tables from incoming files and messages.

Each ``start_*`` function starts a query that processes all available data and stops, or keeps
running if given an ``interval``. Restarted queries resume from their checkpoint. Spark replays the
last micro-batch after a failure, so all writes in this package are idempotent.
"""
