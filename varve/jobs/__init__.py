"""Batch jobs that run against a lake. Each is idempotent and safe to retry after a failure."""
