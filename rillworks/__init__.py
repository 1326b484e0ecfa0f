"""Structured Streaming jobs over a CSV drop folder of crime statistics and two message topics."""

__version__ = "0.1.0"
