"""Readers and writers: tables, the warehouse, GeoJSON, feature services and databases."""
