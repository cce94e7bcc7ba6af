"""Structured Streaming jobs that keep the warehouse and live tables current."""
