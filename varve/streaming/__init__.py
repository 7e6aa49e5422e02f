"""Structured Streaming jobs.

Each job returns its running ``StreamingQuery``. By default the query processes the available data and
stops, which suits scheduled runs; with ``every`` it keeps running. In both modes it resumes from its
checkpoint in the lake, and batches are idempotent, so Spark can safely replay them after a failure.
"""
