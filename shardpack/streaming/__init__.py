"""Structured Streaming jobs over manifest lines as they are delivered."""
