"""Continuous monitoring over the event log with Structured Streaming."""
