"""Relational operators of the warehouse, each a DataFrame function."""
