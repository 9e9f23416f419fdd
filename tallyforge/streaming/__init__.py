"""Structured Streaming jobs. They set no watermark because late data must never be dropped.

Each has a ``start_...`` function that takes any stream and returns its active queries, and a job that replays
an input table through them in micro-batches. Restarting with the same directory resumes from the checkpoint.
"""
