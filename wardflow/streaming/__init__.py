"""Structured Streaming jobs that keep per-stay results current as rows arrive."""
