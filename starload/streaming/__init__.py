"""Restartable Structured Streaming jobs for the loads and reports."""
