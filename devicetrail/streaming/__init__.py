"""Structured Streaming jobs whose results are independent of batch boundaries and restarts.

The jobs merge each micro-batch into tables instead of using watermarked state. A watermark
advances with the producer whose clock is furthest ahead, silently drops late data, and never
emits the final windows.
"""
