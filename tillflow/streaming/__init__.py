"""Structured Streaming jobs: continuous receipt loads and running aggregates."""
