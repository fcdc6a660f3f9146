"""The audit's stages as DataFrame-to-DataFrame functions.

Each function takes already-read tables and returns a lazy DataFrame; reading
and storing happen in :mod:`botrecon.jobs`.
"""
