"""Analytical and operational reports."""
