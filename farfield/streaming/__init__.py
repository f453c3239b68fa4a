"""Structured Streaming jobs for live readings and incoming point files."""
