"""Spark-native retail stream warehouse.

The package turns two message topics -- database change records and app
behaviour logs -- into dimension tables, order, payment and refund facts,
windowed traffic and sales summaries, user age-band profiles and graded
customer comments.  Every operator is a ``DataFrame -> DataFrame`` function
that Catalyst plans; the same operators back batch jobs over stored topics
and Structured Streaming jobs over live ones.

Layout:

* ``emporia.functions``  -- column expressions (time zones, labels, money).
* ``emporia.sources``    -- reading topics and tables, writing sinks.
* ``emporia.operators``  -- the relational operators (decode, facts, state,
  summaries, dimensions, profiling, text).
* ``emporia.plans``      -- whole jobs: ``(spark, root) -> DataFrame``.
* ``emporia.streaming``  -- the streaming forms of the jobs.
"""

__version__ = "0.1.0"
