"""Structured Streaming jobs and the offset-log analysis of streaming queries."""
