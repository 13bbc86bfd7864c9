"""Structured Streaming jobs that keep the silver tables current."""
