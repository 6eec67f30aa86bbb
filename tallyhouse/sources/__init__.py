"""Ingestion and storage: the landing folder, the CSV loader, raw tables and stored tables."""
