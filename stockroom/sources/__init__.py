"""Readers for the feeds and the stored catalog, and the versioned catalog store."""
