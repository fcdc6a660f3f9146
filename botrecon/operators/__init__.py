"""Reusable relational operators of the audit: filters, lookups, group lists, counts and joins."""
