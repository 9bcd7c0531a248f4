"""Structured Streaming jobs that update tables as input files arrive."""
