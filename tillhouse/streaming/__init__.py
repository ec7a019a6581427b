"""Structured Streaming jobs that incrementally update lake tables as export files arrive."""
