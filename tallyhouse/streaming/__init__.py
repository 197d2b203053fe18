"""Structured Streaming sources, and sinks that apply every micro-batch exactly once."""
