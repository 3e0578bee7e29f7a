"""Structured Streaming jobs over arriving sales lines and stock snapshots."""
