"""Warehouse data sources: feed definitions, raw tables, stages for incoming files, and file formats."""
