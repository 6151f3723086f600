"""Structured Streaming jobs that process all available data, stop, and resume from checkpoints."""
