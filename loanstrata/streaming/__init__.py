"""Structured Streaming jobs.

Each ``follow_`` function starts and returns a streaming query. None uses a watermark, so late events are never
dropped and the output tables do not depend on arrival order, batching or restarts.
"""
