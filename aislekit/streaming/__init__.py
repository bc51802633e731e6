"""Structured Streaming jobs over delivered sales rows."""
