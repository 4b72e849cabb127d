"""Extraction runs: stored SQL texts evaluated over registered tables and exported."""
