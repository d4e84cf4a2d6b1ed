"""Keeping the catalog current from a stream of feed rows."""
