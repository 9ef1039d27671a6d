"""Transforms, lookups, deduplication, top-k, data checks and table write modes."""
