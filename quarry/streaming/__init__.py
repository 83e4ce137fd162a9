"""Incremental jobs built on Structured Streaming with restartable progress."""
