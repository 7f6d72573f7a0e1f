"""Structured Streaming jobs: sources, restart-safe sinks and keyed event-time state."""
