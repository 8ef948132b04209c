"""Operators for preparing text corpora: deduplication, filtering, scans, packing and search."""
