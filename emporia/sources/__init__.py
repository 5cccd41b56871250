"""Readers of topics and tables, and writers of the warehouse sinks."""
