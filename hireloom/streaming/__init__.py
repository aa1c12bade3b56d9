"""Structured Streaming jobs that keep tables up to date.

No job sets a watermark: late-arriving records are always processed, and results are independent of
micro-batch boundaries and restarts.
"""
