"""Analytical views of cards, clients and their activity."""
