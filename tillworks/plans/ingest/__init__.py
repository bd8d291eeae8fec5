"""Ingest raw text into validated tables."""
