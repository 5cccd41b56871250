"""Benchmark passages, prefix trees and whitening against brute-force versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporia.llm import decontamination, prefix_tree, whitening


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_passages_equal_a_search_for_every_window(spark):
    draw = random.Random(1)

    def text(n: int) -> str:
        return " ".join(draw.choices(["a", "b", "C", "é", "x1", "it's"], k=n))

    items = [(i, text(draw.choice([4, 5, 7, 9, 10, 11, 20]))) for i in range(40)] + [(None, text(12)), (5, None), (5, text(12)), (6, "")]
    documents = [(i, text(draw.choice([0, 1, 3, 5, 10, 40, 200]))) for i in range(200)] + [(None, None), (None, "a b"), (7, "x " * 5000)]
    documents += [(1000 + i, f"{text(5)} {t}, {text(4)}") for i, t in items if i and t]
    windows = defaultdict(set)
    for i, t in items:
        w = plain_words(t)
        for start in range(len(w) - min(len(w), 10) + 1 if w else 0):
            windows[tuple(w[start:start + 10])].add(i)
    want = []
    for i, t in documents:
        w, hit, found = plain_words(t), set(), set()
        for n in {len(x) for x in windows}:
            for start in range(len(w) - n + 1):
                if near := windows.get(tuple(w[start:start + n])):
                    hit.update(range(start, start + n))
                    found |= {str(x) for x in near if x is not None}
        want.append((i, len(w), len(hit), sorted(found)))
    # Columns that the operator uses names of itself.
    frame = spark.createDataFrame([(*d, 1, 1, 1) for d in documents], "doc_id long, text string, row int, hash int, item int")
    got = decontamination.contamination(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=str) == sorted(want, key=str)
    assert any(n for _, _, n, _ in want)


def test_passages_of_empty_tables(spark):
    documents, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontamination.contamination(documents, items).collect()] == [(1, 2, 0, [], [])]
    assert decontamination.contamination(documents.limit(0), items).count() == 0


@pytest.mark.parametrize("part", [2, 4096])
def test_prefix_tree_equals_a_walk_over_all_prefixes(spark, monkeypatch, part):
    monkeypatch.setattr(prefix_tree, "PART", part)  # small parts split every conversation
    draw = random.Random(3)
    # Made-up turns: few different ones, so that conversations share beginnings.
    turns = [(c, t, draw.choice(["user", None]), draw.choice(["hi", "é", None])) for c in range(60) for t in range(draw.randint(1, 9))]
    turns += [(70, None, "user", "hi"), (70, None, "user", "hi"), (71, 5, "", ""), (72, 9, None, None)]
    silent = [80, 81, 3]
    said = defaultdict(list, {c: [] for c in silent})
    for c, t, role, text in sorted(turns, key=lambda x: (x[0], x[1] is not None, x[1] or 0)):
        said[c].append((role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c in sorted(said):
        path = tuple(said[c])
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[:d - 1]].add(path[:d])
    saved, leaves = {}, {}
    for path in sorted(members, key=len, reverse=True):
        saved[path] = sum(saved[x] for x in children[path]) + (len(members[path]) - 1) * (len(path[-1][1].encode()) if path else 0)
        leaves[path] = sum(leaves[x] for x in children[path]) or 1
    want = [(members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]), leaves[p], saved[p],
             hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest() if p in ends else None) for p in list(members)]
    nodes, last = prefix_tree.prefix_tree(spark.createDataFrame([(*t, 1, 1) for t in turns], "conv_id long, turn long, role string, text string, a int, depth int"),
                                          spark.createDataFrame([(c,) for c in silent], "conv_id long"))
    got = nodes.join(prefix_tree.end_digests(last), prefix_tree.NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_prefix_tree_of_no_conversations(spark):
    nodes, ends = prefix_tree.prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nodes.count() == ends.count() == 0


def test_whitening_equals_a_dense_decomposition(spark):
    draw = np.random.default_rng(2)
    rows = [[float(x) for x in v] for v in draw.normal(size=(300, 40)) * np.linspace(1, 3, 40)]
    rows += rows[:20] + [None, [], [1.0], [float("nan")] * 40, [None] * 40]
    whole = whitening.quantised(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>"), 64)
    moved = whole.withColumn("embedding", F.transform("embedding", lambda c: c + 1_000_000))
    model = whitening.fit(moved, 16)
    x = {r.vec_id: r.embedding for r in moved.collect() if r.embedding and len(r.embedding) == 40}
    distinct = np.array(sorted(set(map(tuple, x.values()))))
    sums, n = distinct.sum(axis=0), len(distinct)
    centred = (distinct * n - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert (model.rows, model.sums) == (n, sums.tolist()) and model.identity_error < 1e-10
    assert model.eigenvalues == pytest.approx(values[::-1][:16], rel=1e-12) and model.variance == pytest.approx(values.sum())
    got = whitening.whiten(moved, model).collect()
    assert {r.vec_id for r in got} == set(x)
    for r in got:
        want = (np.array(x[r.vec_id]) * n - sums) / n @ vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
        assert np.abs(r.whitened) == pytest.approx(np.abs(want), abs=1e-8)
        assert int(r.deviation) == sum((n * a - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums))


@pytest.mark.parametrize("rows, components", [([], 0), ([[1, 2]], 0), ([[1, 2], [1, 2], [3, 4]], 1), ([None], 0)])
def test_whitening_of_flat_tables(spark, rows, components):
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<long>")
    found = whitening.whiten(df, whitening.fit(df, 16)).collect()
    assert [len(r.whitened) for r in found] == [components] * len([r for r in rows if r])
