"""Structured Streaming jobs: landing, rollups and serving."""
