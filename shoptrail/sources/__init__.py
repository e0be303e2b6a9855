"""Readers and writers for input datasets, CSV extracts, managed tables and scratch storage."""
