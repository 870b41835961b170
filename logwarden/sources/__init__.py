"""Readers for the raw log tables and files, and writers for results."""
