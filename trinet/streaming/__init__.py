"""Structured Streaming jobs: the edge-change stream and arriving edge files."""
