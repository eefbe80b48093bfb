"""Structured Streaming jobs over landed orders and order lines."""
