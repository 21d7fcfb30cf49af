"""Structured Streaming jobs: dump ingest and running aggregates."""

__all__ = [
]
