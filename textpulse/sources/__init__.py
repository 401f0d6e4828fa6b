"""Explicit schemas, table readers, feed-line parsing and the capture CSV sink."""
