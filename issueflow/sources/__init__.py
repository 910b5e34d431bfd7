"""Scans of landed data: raw line tables, newline-delimited JSON files and recorded REST pages."""
