"""Structured Streaming forms of the ingest and of the running aggregates.

Each capture row is independent, so the ingest itself needs no state: every micro-batch is
processed like a batch job and written to a folder named by its batch id with overwrite, so
a replayed batch rewrites its own output instead of adding it twice. Running aggregates use
Spark's state store (restored from the checkpoint after a restart) and publish their
changed rows per batch the same way.
"""
