"""Structured Streaming jobs: live counts, the post archive and request answers."""
