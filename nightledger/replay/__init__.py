"""Replay jobs against the captured inputs of a nightly run without modifying the capture."""
