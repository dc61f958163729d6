"""Structured Streaming jobs that consume the feeds and commit each micro-batch exactly once."""
