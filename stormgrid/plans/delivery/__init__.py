"""Delivery jobs for public layers, exports, tiles and map traffic analysis."""
