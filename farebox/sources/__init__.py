"""Readers of landed files, lookups and database tables."""
