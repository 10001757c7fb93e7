"""Structured Streaming jobs over landed snapshot files.

Landed files are read with Spark's file source, in arrival order; a file's
arrival time is its modification time and its poll time is the stamp in its
name.  Each micro-batch is applied with ``foreachBatch`` to a
:class:`~feedyard.storage.VersionedTable` whose version number is derived
from the batch id, so a batch replayed after a failure rewrites the same
version from the same previous version: progress is exactly once, and a
stop and restart from the checkpoint neither skips nor repeats a file.  The
state lives in the table, so no state store or watermark is needed.
"""
