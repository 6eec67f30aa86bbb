"""Warehouse models, each defined as a DataFrame transformation. ``catalog`` wires them together."""
