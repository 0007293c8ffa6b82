"""Bulk loads from a stage into the raw layer, with quarantine and load history tables."""
