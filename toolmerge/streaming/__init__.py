"""Structured Streaming ingestion with checkpointed, restartable progress."""
