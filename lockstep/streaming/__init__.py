"""Structured Streaming jobs.

Each job returns a ``DataStreamWriter`` with its checkpoint location set. The caller chooses the
trigger: ``processingTime`` to run continuously, or ``availableNow`` to catch up and stop.
"""
