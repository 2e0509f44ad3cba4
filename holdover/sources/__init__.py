"""Readers for tables, directory listings and published files."""
