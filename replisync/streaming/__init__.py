"""Structured Streaming jobs that keep replicas and run-log views up to date.

Every stream writes through :class:`~replisync.streaming.sink.VersionedSink`:
each micro-batch produces the next version of a table and is then recorded
as committed, so a query restarted from its checkpoint skips batches it has
already applied.
"""
