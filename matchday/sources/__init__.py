"""Readers and writers for source and staged tables."""
