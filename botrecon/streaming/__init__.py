"""Continuously maintained audit tables with Structured Streaming.

Raw inputs arrive as files in landing folders.  Each query keeps its progress
in a checkpoint under the shared folder, so a stopped query resumes where it
left off without losing or double-counting rows.
"""
