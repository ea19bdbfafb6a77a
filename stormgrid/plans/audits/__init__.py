"""Audit jobs for stored tables, sync runs and public data exposure."""
