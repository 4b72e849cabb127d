"""Sinks: row-capped workbooks, CSV and JSON Lines, with manifests of written files."""
