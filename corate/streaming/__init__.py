"""Structured Streaming jobs that update tables incrementally and serve results from a saved model."""
