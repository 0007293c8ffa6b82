"""Scheduled jobs: the morning load and the daily star schema build."""
