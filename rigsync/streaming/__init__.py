"""Structured Streaming jobs: keep tables current from rows or files arriving over time."""
