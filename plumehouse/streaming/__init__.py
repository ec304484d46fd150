"""Consumers of the live stream, built on Structured Streaming.

Each ``start_...`` function takes a stream and a ``Consumer`` and returns the running query; the matching ``read_...``
function returns its stored output. All consumers can be restarted at any point without losing or duplicating
rows, and their final tables don't depend on micro-batch boundaries. State is persisted in tables rather than in
Spark's state store, so no watermark drops late data or evicts state.
"""
