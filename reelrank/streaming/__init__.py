"""Structured Streaming jobs.

Each job takes any streaming DataFrame and an output directory for its tables and checkpoint. When
restarted with the same directory, it resumes from the checkpoint with exactly-once semantics.
Without an ``interval``, it processes the available data and stops; with one, such as
``"30 seconds"``, it keeps running on a processing-time trigger.

Events are processed however late they arrive, so there are no watermarks and state is stored in
RocksDB.
"""
