"""Batch warehouse jobs that load the history, build its summary tables and generate reports."""
