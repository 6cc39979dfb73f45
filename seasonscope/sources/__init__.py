"""Readers and writers: source tables, season files, staged data, catalog tables."""
