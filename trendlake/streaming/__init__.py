"""Structured Streaming jobs driven by object-created notifications."""
