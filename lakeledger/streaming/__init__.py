"""Structured Streaming jobs: landing, cleaning, windowed indicators and alerts."""
