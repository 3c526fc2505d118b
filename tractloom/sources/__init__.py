"""Readers for the stored tables and for landed JSON, shapefile, CSV and GeoJSON files."""
