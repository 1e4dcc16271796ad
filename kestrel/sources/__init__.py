"""Readers, parsers, writers and seeded generated tables."""
