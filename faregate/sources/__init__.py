"""Readers for landed files and raw tables."""
