"""Structured Streaming jobs over the sales message stream and notifications."""
