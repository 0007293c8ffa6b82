"""Tillhouse: a retail data warehouse on PySpark, from file ingestion to tested marts and reports."""

__version__ = "0.1.0"
