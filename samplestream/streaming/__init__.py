"""Structured Streaming jobs over the raw feed, sharing the batch operators."""
