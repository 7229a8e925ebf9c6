"""Structured Streaming jobs that incrementally update tables as downloads, readings and requests arrive."""
