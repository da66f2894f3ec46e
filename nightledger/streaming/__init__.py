"""Structured Streaming versions of the warehouse loads and fraud rules."""
