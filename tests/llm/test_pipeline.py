"""Every stage from raw documents to tokens, on tables with missing and repeated ids and clashing columns."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline as pipeline
import pytest
from pyspark.sql import functions as F

from emporia.llm import simhash
from emporia.llm.rows import taken

SCHEMA = "doc_id long, text string, lang string, source string, copy int, row int, key string, component_id int"


def some(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, 1, 2, "k", 3) for i, t, s in rows], SCHEMA)


def texts(df) -> Counter:
    assert df.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_language_drops_only_texts_without_letters(spark):
    rows = [(None, "some words of this text", "a"), (1, "other words", "a"), (1, "and more words", "a"), (1, "12 345", "a"), (2, None, "a"), (3, "", None)]
    assert texts(pipeline.known_language(spark, some(spark, rows), "")) == Counter([(i, t) for i, t, _ in rows[:3]])


def test_one_of_equal_texts_stays(spark):
    rows = [(None, "a b", "a"), (None, "a  b", "a"), (1, "c", "a"), (1, "d", "a"), (None, "e", None), (4, "d", "a"), (5, None, "a"), (6, "", "a")]
    left = texts(pipeline.without_copies(spark, some(spark, rows), ""))
    assert Counter(" ".join((t or "").split()) for _, t in left.elements()) == Counter(["a b", "c", "d", "e", ""])


def test_one_of_similar_texts_stays(spark):
    rows = [(None, "one two three four", "a"), (None, "ONE two three four", "a"), (1, "five six seven", "a"), (1, "eight nine ten", "a"), (None, "eleven", None)]
    assert len(list(texts(pipeline.without_near_copies(spark, some(spark, rows), "")).elements())) == 4


def test_mix_takes_rows_by_themselves(spark):
    rows = [(None if i % 2 else 7, f"word{i} " * 5, "ab"[i % 2]) for i in range(40)]
    left = texts(pipeline.mixed_sources(spark, some(spark, rows), ""))
    assert set(left) <= {(i, t) for i, t, _ in rows} and max(left.values()) <= 2 and abs(sum(left.values()) - 60) <= 2


@pytest.mark.parametrize("rows", [[], [(None, "some words here", None), (3, "and others there", "a")]])
def test_whole_way(spark, tmp_path, rows):
    some(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert (pipeline.run(spark, str(tmp_path)).count() > 0) == bool(rows)


def test_stages_write_no_second_copy_of_a_stored_table(spark, tmp_path, monkeypatch):
    draw = random.Random(4)
    rows = [(i % 50, " ".join(f"{draw.getrandbits(60):x}" for _ in range(300)), "ab"[i % 2]) for i in range(400)]
    some(spark, rows).repartition(3).write.parquet(f"{tmp_path}/documents")
    stored = spark.read.parquet(f"{tmp_path}/documents")
    numbers, name = pipeline.numbered(stored)
    assert numbers.select(name).distinct().count() == 400
    assert sorted(map(str, numbers.collect())) == sorted(map(str, numbers.repartition(5).collect()))
    size = sum(f.stat().st_size for f in (tmp_path / "documents").iterdir())
    for stage in (pipeline.known_language, pipeline.without_near_copies, pipeline.mixed_sources):
        root = tmp_path / stage.__name__
        monkeypatch.setattr("emporia.sources.staging.staging_root", lambda _, root=root: str(root))
        assert set(texts(stage(spark, stored, ""))) <= {(i, t) for i, t, _ in rows}
        assert sum(f.stat().st_size for f in root.rglob("*.parquet")) < size / 2


def test_texts_stay_where_they_are_read(spark, tmp_path, capsys):
    some(spark, [(i, f"word{i} and others{i} here{i}", "ab"[i % 2]) for i in range(20_000)]).write.parquet(f"{tmp_path}/documents")
    stored = spark.read.parquet(f"{tmp_path}/documents")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        for stage in (pipeline.without_copies, pipeline.without_near_copies, pipeline.mixed_sources):
            capsys.readouterr()
            stage(spark, stored, "").explain()
            assert "hashpartitioning" not in capsys.readouterr().out, stage.__name__
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_rows_are_taken_by_number(spark, limit):
    numbers = [0, 1, 62, 63, 64, 127, 128, (3 << 33) + 63, (1 << 62) + 5]
    rows = spark.createDataFrame([(n, f"text {n}", "x", 1) for n in numbers], "row long, text string, block string, bits int")
    wanted = spark.createDataFrame([(n, i % 4) for i, n in enumerate(numbers)], "row long, copies long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        again = Counter(tuple(r) for r in taken(rows, wanted, "row", "copies").collect())
        once = Counter(tuple(r) for r in taken(rows, wanted.filter("copies = 3"), "row").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert again == Counter({(n, f"text {n}", "x", 1): i % 4 for i, n in enumerate(numbers) if i % 4})
    assert once == Counter((n, f"text {n}", "x", 1) for n in (63, (3 << 33) + 63))


def test_rows_that_are_no_stored_table_get_numbers_of_their_own(spark, tmp_path):
    some(spark, [(1, "a b", "a"), (2, "c", "a")]).write.parquet(f"{tmp_path}/documents")
    stored = spark.read.parquet(f"{tmp_path}/documents")
    for docs in (stored.withColumn("lang", F.explode(F.array(F.lit("x"), F.lit("y")))), stored.union(stored), stored.crossJoin(spark.range(2)).drop("id")):
        numbers, name = pipeline.numbered(docs)
        assert numbers.select(name).distinct().count() == 4


def test_links_equal_a_comparison_of_all_fingerprints(spark, monkeypatch):
    values = [0, 3, 15, 15, 1 << 63, (1 << 63) | 7, 0xFF00, 0xFF03, 0xFF0F, 0xF0F0F0]
    keys = [1, None, 3, None, None, 5, 9, 8, None, None]
    frame = spark.createDataFrame([(k, v - (1 << 64) if v >> 63 else v) for k, v in zip(keys, values)], "doc_id long, bits long")
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: frame)
    group = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((k for k, x in zip(keys, group) if x == g and k is not None), default=None) for g in group}
    got = simhash.near_duplicates(frame, 3, 2).collect()
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in got), key=str) == sorted(((k, f"{v:016x}", least[g]) for k, v, g in zip(keys, values, group)), key=str)
