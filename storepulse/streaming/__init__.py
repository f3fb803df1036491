"""Structured Streaming jobs over the sales feed and the landing folder."""
