"""Warehouse inputs: the drop folder, its feeds, and the source system."""
