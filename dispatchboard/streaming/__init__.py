"""Structured Streaming jobs: the board kept current from clock ticks, and the
cycle extracts kept current as source rows arrive."""
