"""Structured Streaming loads and running totals.

Sources are file streams over the exported tables.  Sinks are per-batch
logs written from ``foreachBatch``: every micro-batch writes its rows under
``batch_id=<n>`` with overwrite, so a batch replayed after a restart replaces
its own output instead of adding to it, and the stream's checkpoint records
which batches are done.  Readers reduce the log to the current result.
"""
