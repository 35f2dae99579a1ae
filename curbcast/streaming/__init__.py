"""Structured Streaming jobs that incrementally update results as monthly trip files arrive."""
