"""Structured Streaming queries of the scoring service and live reports."""
