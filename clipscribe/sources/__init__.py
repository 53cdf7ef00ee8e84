"""Readers and writers for tables and audio."""
