"""Structured Streaming sources and micro-batch sinks used by the streaming jobs."""
