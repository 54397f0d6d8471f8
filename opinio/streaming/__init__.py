"""Structured Streaming jobs over arriving review feed deliveries."""
