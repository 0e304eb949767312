"""Structured Streaming jobs over raw drops and the click-stream."""
