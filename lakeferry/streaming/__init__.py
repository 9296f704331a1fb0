"""Structured Streaming jobs: upsert and append micro-batches, and run state from the status log."""
