"""Structured Streaming jobs: filtering arriving files, landing broker events,
de-duplication, windowed aggregates, recent-points state, live detection and
incident alerts, and incremental curation.

Every job takes a streaming DataFrame and a checkpoint folder, so the same code
runs on any source (files, a broker) and resumes after a stop without loss or
repeats.
"""
