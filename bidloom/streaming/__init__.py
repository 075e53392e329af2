"""Structured Streaming entry points, with checkpoint recovery and exactly-once semantics."""
