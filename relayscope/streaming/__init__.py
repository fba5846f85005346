"""Structured Streaming jobs and utilities for replaying archived logs through them."""
