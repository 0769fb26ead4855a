"""Readers and writers for input tables, CSV and JSON files, and the versioned catalog store."""
