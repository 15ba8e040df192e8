"""Readers: named tables, lake lines and archive files."""
