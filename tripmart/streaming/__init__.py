"""Streaming jobs that update their output as raw files arrive."""
