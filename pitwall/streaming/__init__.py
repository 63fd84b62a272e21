"""Structured Streaming jobs that publish landing-zone deliveries as they arrive."""
