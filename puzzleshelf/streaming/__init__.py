"""Structured Streaming jobs. None uses a watermark, so late data is never dropped."""
