"""Structured Streaming jobs that keep tables current and equal to their batch counterparts."""
