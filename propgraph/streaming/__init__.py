"""Structured Streaming jobs over GraphML deliveries as they land."""
