"""Batch jobs: each reads its input, applies operators and writes its outputs to given paths."""
