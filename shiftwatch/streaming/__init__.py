"""Structured Streaming jobs over the poll stream.

Each job reads polls as a stream (in arrival order), keeps its results in a
versioned output table (``snapshots``) and resumes from its checkpoint after
a stop. Micro-batches are idempotent: re-running a batch id rewrites the
same version.
"""
