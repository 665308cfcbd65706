"""Delimited delivery files, feed discovery, landing, and clean-table files."""
