"""Readers, writers and the explicit schemas of the stored tables."""
