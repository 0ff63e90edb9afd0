"""Structured Streaming jobs: checkpointed, restartable, with idempotent sinks."""
