"""Structured Streaming jobs that keep the customer tables current."""
