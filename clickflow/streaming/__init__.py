"""Structured Streaming jobs of the live engine: refine, live scores, and
the engine that starts all three on one enriched stream."""
