"""Readers and writers for tables with declared schemas, CSV extracts, JSON Lines logs and output folders."""
