"""Structured Streaming jobs over invoice lines and stock counts."""
