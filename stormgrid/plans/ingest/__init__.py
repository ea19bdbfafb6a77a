"""Ingestion plans for the initial load, polled feeds and pushed messages."""
