"""Each query with independent SQL returns exactly what that SQL returns at sf0.01."""

from __future__ import annotations

import pytest

from emporia.plans import moderation, profiles, sales, streams, traffic, warehouse
from emporia.plans.oracles import all_sql
from tests.compare import compare, duck

JOBS = {}
for module in (warehouse, traffic, sales, profiles, moderation, streams):
    for name in dir(module):
        if not name.startswith("_"):
            JOBS.setdefault(name, getattr(module, name))

ORACLES = all_sql()


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, sf001, con, name):
    job = JOBS[name]
    got, want, cols = compare(job(spark, sf001), con, ORACLES[name])
    assert set(cols) <= set(job(spark, sf001).columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")
    assert sum(want.values()) > 0, f"{name}: oracle returned no rows"


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    """The same comparison over the small tables with nulls, repeated rows and repeated keys."""
    got, want, _ = compare(JOBS[name](spark, odd_dir), odd_con, ORACLES[name])
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")
