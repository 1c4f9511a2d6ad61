"""Structured Streaming jobs: continuous scoring, de-duplication, windowed
request volume and continuously maintained rollups, plus key-merged stored
tables."""
