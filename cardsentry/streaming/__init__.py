"""Structured Streaming jobs that incrementally update warehouse tables as transaction files arrive."""
