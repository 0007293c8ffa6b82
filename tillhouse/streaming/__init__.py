"""Structured Streaming jobs that keep raw tables, facts, dimensions and test results up to date.

State is stored in the target tables, so late-arriving rows are never dropped. The final table contents are
independent of arrival order, batch boundaries and restarts.
"""
