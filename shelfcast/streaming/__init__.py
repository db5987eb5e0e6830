"""Structured Streaming jobs that incrementally update the store as files arrive."""
