"""Structured Streaming jobs that keep clean tables and figures current as
delivery files land."""
