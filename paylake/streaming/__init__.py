"""Restartable Structured Streaming versions of the load and the rate audit."""
