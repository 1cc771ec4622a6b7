"""Structured Streaming versions of the cleaning, counting and rating jobs."""
from slicewise.streaming.sinks import BatchLog

__all__ = ["BatchLog"]
