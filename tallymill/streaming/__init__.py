"""Structured Streaming jobs that update tables incrementally.

No job uses a watermark, so late data is never dropped. Final results are independent of
arrival order, micro-batch boundaries and restarts.
"""
