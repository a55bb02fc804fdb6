"""Structured Streaming jobs: slot metrics emitted as buckets close, and streaming alert scoring."""
