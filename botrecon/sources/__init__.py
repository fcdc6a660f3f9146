"""Readers and writers at the edges of the audit: tables, files and stage tables."""
