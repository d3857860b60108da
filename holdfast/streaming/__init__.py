"""Structured Streaming jobs that incrementally update stored tables as rows and files arrive."""
