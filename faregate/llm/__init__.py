"""Operators for preparing text corpora: filtering, deduplication, scans, search, mixing and packing."""
