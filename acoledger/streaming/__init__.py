"""Structured Streaming jobs that update tables incrementally as files arrive.

The payer's files can arrive late, out of order or more than once, and none may be dropped.
These jobs therefore use no watermarks, and their results do not depend on micro-batch boundaries.
"""
