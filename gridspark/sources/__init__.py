"""Readers, parsers, codecs and writers for grid data."""
