"""Data models: staged sources, the enriched event table and the three marts built on it."""
