"""Approximate aggregates, customer identity resolution and predictions built on the warehouse models."""
