"""Streaming runtime: job definitions, inputs, sinks and replay of recorded input."""
