"""Structured Streaming jobs that incrementally update stored tables.

Plays and forecasts can arrive months late and must not be dropped, so no job sets a watermark. Each job produces
the same result as its batch counterpart regardless of batch size, arrival order and restarts.
"""
