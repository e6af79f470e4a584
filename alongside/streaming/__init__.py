"""Structured Streaming jobs that incrementally update result tables as position reports arrive."""
