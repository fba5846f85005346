"""Identify the rooms, servers, ISPs and devices that cause bad live-video send rates."""

__version__ = "0.1.0"
