"""Structured Streaming versions of the landing and merge jobs.

Each job reads a landed table as a file stream, keeps its progress in a
checkpoint under the shared work folder and upserts every micro-batch into a
versioned store with the micro-batch id as the batch id, so a restart from the
checkpoint replays at most the last batch and the replay is a no-op.
"""

__all__ = []
