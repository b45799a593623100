"""Structured Streaming jobs that update tables as reviews, files and requests arrive."""
