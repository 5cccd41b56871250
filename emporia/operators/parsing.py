"""Evaluating an expensive expression (a JSON parse) once per row.

Catalyst pushes filters below projections by substituting each projected
expression into the predicate, and rewrites every field read of a parsed
JSON struct into a parse of its own.  A validity filter on a parsed topic
would then parse each record once per field it tests, and do so before any
repartition, in the scan's tasks.  Producing the parsed columns with a
generator stops that: a filter on generated columns stays above the
generator, so each record is parsed exactly once, wherever the plan puts
the parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_parsed(df: DataFrame, keep: list[str], **parsed: Column) -> DataFrame:
    """``keep`` columns of ``df`` plus each named expression, each evaluated once per row."""
    one = F.array(F.struct(*[expr.alias(name) for name, expr in parsed.items()]))
    return df.select(*keep, F.inline(one))


def whole_number(text: Column) -> Column:
    """The whole part of a number in any JSON form (``1000``, ``1000.0``, ``1e3``); null for other text."""
    return F.coalesce(text.try_cast("bigint"), text.try_cast("decimal(38,9)").try_cast("bigint"))
