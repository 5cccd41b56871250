"""Whole jobs over a folder of stored topics and tables.

Every job is a function ``(spark, root, **params) -> DataFrame``: it reads
the tables it needs below ``root`` and returns its result lazily.  Writing
the result to its sink is a separate step (``emporia.sources.sinks``), so
the same plan serves a one-off batch run, a scheduled rebuild or a test.
"""
