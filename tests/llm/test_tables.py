"""Operators on small tables with nulls, empty texts, ties, repeated rows and clashing column names."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporia.llm import components, exact_dedup, language, mixing, page_text, repetition, secrets, simhash, url_filter
from emporia.sources.staging import staging_path

TEXTS = [None, "", " \n ", "one two three four", "one  two\tthree four", "ONE two three four", "one two three four", "word " * 4000, "é 中 😀", "a b", None]
SCHEMA = "doc_id long, text string, lang string, source string, key string, size string, digest string, ids string, file string, host string"


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, ["b", "a", None][i % 3], "x", "x", "x", "x", "x", "x") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.filter("doc_id < 0")


@pytest.mark.parametrize("digest", [None, lambda text: F.unhex(F.lit("00"))], ids=["sha256", "all_collide"])
def test_exact_copies(documents, digest):
    found = exact_dedup.exact_duplicates(documents, **({"digest": digest} if digest else {}))
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    want = {i: (plain.index(t), plain.count(t), plain.index(t) == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(plain)}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found.collect()} == want


@pytest.mark.parametrize("digest", [None, lambda text: F.unhex(F.lit("00"))], ids=["sha256", "all_collide"])
def test_one_row_stays_of_repeated_and_missing_keys(spark, digest):
    rows = [(None, "a b"), (7, "a b"), (7, "a b"), (7, "a b"), (9, "a b"), (7, "c"), (None, "d"), (None, "d")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), **({"digest": digest} if digest else {})).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in found) == sorted([
        ("None", "7", 5, False), ("7", "7", 5, True), ("7", "7", 5, False), ("7", "7", 5, False), ("9", "7", 5, False),
        ("7", "7", 1, True), ("None", "None", 2, True), ("None", "None", 2, False)])


def test_exact_copies_with_text_keys(spark):
    found = exact_dedup.exact_duplicates(spark.createDataFrame([("b", "x"), ("a", " x"), ("c", " x")], "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == [("a", "a", 2, True), ("b", "b", 1, True), ("c", "a", 2, False)]


def test_a_later_stream_carries_on(spark):
    arrived, state = staging_path(spark, "test-arrivals"), staging_path(spark, "test-state")
    for start in (10, 5):
        spark.range(start, start + 3).selectExpr("id key", "'f' locator", "binary('d') digest").write.mode("append").parquet(arrived)
        stream = spark.readStream.schema("key long, locator string, digest binary").parquet(arrived)
        last = exact_dedup.keep_state(stream, state).first()
    assert (last["first"]["key"], last["documents"]) == (5, 6)


def test_near_copies(documents):
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents, 3, 2).collect()}
    assert found[0] == found[1] == found[2] == found[10] == ("0" * 16, 0)
    assert found[3] == found[4] == found[5] == found[6] and found[3][1] == 3 and found[9][1] == 9


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(3, 3), (140, 139)]
    got = {(r.node, r.root) for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(i, 100) for i in range(100, 141)} | {(i, 7) for i in [7, *range(200, 260)]}


def test_mix_meets_targets_and_repeats(documents):
    first, again = (sorted(mixing.mix(d, [5, 2, 1], 1.5).collect()) for d in (documents, documents.repartition(5)))
    assert first == again and len(first) == len(TEXTS)
    words = {r.doc_id: r["size"] for r in first}
    assert words == {i: len((t or "").split()) for i, t in enumerate(TEXTS)}
    by_source = {}
    for r in first:
        assert 0 <= r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size
        by_source.setdefault(r.doc_id % 3, []).append(r)
    for rows in by_source.values():
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 1
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(1.5 * sum(words.values()))


def test_page_texts_of_rows_that_share_an_id(spark):
    footer = "<div>All pages of this host end with the same long line about its owner and terms</div>"
    pages = [(1, f"http://a.example/{i}", f"<div>{'Only here ' * i}page {i}</div>{footer}") for i in range(4)]
    found = [r.text for r in page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()]
    assert sorted(found) == sorted(f"{'Only here ' * i}page {i}" for i in range(4))


def test_page_texts_drop_what_a_host_repeats(spark):
    repeated = "<div>Read more stories on this site today</div>"
    pages = [(i, f"http://A.example/{i}", f"<nav>x</nav>{repeated}<div>Only page {i} says this here</div>") for i in range(3)]
    pages += [(3, "http://b.example/", repeated), (4, None, None), (5, "http://b.example/5", f"<article><p>Story</article>{repeated.upper()}")]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {0: "Only page 0 says this here", 1: "Only page 1 says this here", 2: "Only page 2 says this here",
                     3: "Read more stories on this site today", 4: "", 5: "Story\nREAD MORE STORIES ON THIS SITE TODAY"}


def test_page_texts_keep_ordinary_words_and_stories_at_two_addresses(spark):
    phrases = [" ".join(f"{a}{i}" for a in "abcdef") for i in range(6)]
    texts = [f"{phrases[i]} {phrases[(i + 1) % 6]}" for i in range(6)]  # each half is also on another page
    story = "The same story is found at two addresses of this host and keeps its text"
    footer = "All pages of this host end with the same long line about its owner and terms"
    pages = [(i, f"http://a.example/{i}", f"<div>{t}</div><div>{footer}</div>") for i, t in enumerate([*texts, story, story])]
    pages += [(i, f"http://b.example/{i}", f"<div>{story}</div>") for i in (8, 9)]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == dict(enumerate([*texts, story, story, story, story]))


def test_url_rules_and_distrust_over_links(spark):
    pages = [(1, "http://bad.test/x", ""), (2, "http://Friend.test?q", '<a href="http://bad.test/">'), (3, "https://good.example/ok/1#a", ""),
             (4, "http://other.example", '<a href="http://good.example/">'), (5, None, None), (6, "no scheme", ""), (7, "http://sub.good.example/no", "")]
    plain = [(i, f"http://host{i}.test/", "") for i in range(10, 20)]  # most hosts have no part in this
    rules = [("block", "bad.test/"), ("allow", "good.example/"), ("block", "good.example/no")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(spark.createDataFrame(pages + plain, "page_id long, url string, html string"), rules).collect() if r.page_id < 10}
    assert found == {1: ("bad.test", "/x", "bad.test/", "block"), 2: ("friend.test", "", None, "block"), 3: ("good.example", "/ok/1", "good.example/", "allow"),
                     4: ("other.example", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("sub.good.example", "/no", "good.example/no", "block")}


def test_distrust_reaches_far_hosts_of_a_large_graph(spark):
    pages = [(0, "http://h0.test/", "")] + [(i, f"http://h{i}.test/", f'<a href="http://h{i - 1}.test/">') for i in range(1, 15)]
    plain = [(i, f"http://plain{i}.test/", "") for i in range(100, 700)]
    found = url_filter.judge_urls(spark.createDataFrame(pages + plain, "page_id long, url string, html string"), [("block", "h0.test/")])
    assert {r.page_id for r in found.filter("verdict = 'block'").collect()} == set(range(15))  # 0.3 * 0.7 ** 14 is above 1 / 615


def test_languages_of_held_out_documents(spark, data_dir):
    stored = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.fit(stored.filter(~language.held_out()))
    unseen = language.identify(stored.filter(language.held_out()), model).join(stored.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in unseen) >= 0.97 * len(unseen)


def test_quality_of_odd_texts(documents):
    found = {r.doc_id: r for r in repetition.quality(documents).collect()}
    assert (found[7].n_words, found[7].n_repeat_words, found[7].longest_repeat, found[7].kept) == (4000, 4000, 3999, False)
    assert found[0].base_failed and found[8].word_chars == 3


def test_a_long_repeat_rejects_a_text_that_is_mostly_new(spark):
    new = [f"w{i}" for i in range(1850)]
    texts = [(size, " ".join(new + new[:size])) for size in (50, 51, 150)]
    found = {r.doc_id: (r.base_failed, r.longest_repeat, r.kept) for r in repetition.quality(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {50: (False, 50, True), 51: (False, 51, False), 150: (False, 150, False)}


def test_language_scoring_holds_little_at_once(spark):
    class Measured(language.LanguageModel):
        def shares(self, texts):
            tracemalloc.start()
            found, most = super().shares(texts), tracemalloc.get_traced_memory()[1]
            tracemalloc.stop()
            assert most < 100_000_000, most
            return found

    model = Measured(["de", "en", "es", "fr"], np.zeros((language.BUCKETS, 4)), {}, np.zeros((4, 4)))
    docs = spark.range(0, 800, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 1000).alias("text"))
    assert language.identify(docs, model).filter("score > 0").count() == 800
