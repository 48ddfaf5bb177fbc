"""Sinks: console, text and CSV files, time-bucketed folders, message logs."""
