"""Structured Streaming forms of ingest, incremental merge, alerts and arrival volume.

Each job reads arriving sheets as a stream, joins their rows from a static
table, and keeps its progress in a checkpoint folder, so a restart neither
loses nor repeats an arrival.
"""
