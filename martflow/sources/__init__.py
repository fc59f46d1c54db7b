"""Readers for landed topics and maintained tables."""
