"""Structured Streaming jobs over the live price feed."""
