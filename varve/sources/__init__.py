"""Data sources and sinks: the landing zone, lake tables and scratch storage."""
