"""Composed jobs: the cycle extracts, the refresh, multi-tick replay and checks."""
