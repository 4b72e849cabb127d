"""Streaming and incremental upkeep of movement-derived tables."""
