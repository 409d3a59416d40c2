"""Structured Streaming jobs that incrementally update tables as loan files and reports arrive."""
