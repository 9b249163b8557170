"""Incremental tables that are updated batch by batch and match the result of a full refresh."""
