"""Structured Streaming jobs that incrementally update persisted tables."""
