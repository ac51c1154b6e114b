"""Structured Streaming jobs over the landing streams of headers and lines."""
