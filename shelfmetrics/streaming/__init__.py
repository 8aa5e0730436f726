"""Structured Streaming jobs over sales lines, stock snapshots and arrivals."""
