"""Structured Streaming jobs that keep the pipeline's tables current as records arrive."""
