"""The operators with their production parameters, applied to whole stored tables.

Each job takes a session and the folder of the tables.  Vocabulary files come
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import bpe, decontamination, exact_dedup, language, mixing, page_text, repetition, secrets, simhash, token_files, url_filter
from emporia.sources.staging import staging_path
from emporia.sources.tables import Tables

MIX_WEIGHTS, MIX_TOTAL = [5, 2, 1], 1.5
SHINGLE, RADIUS = 3, 2
END_ID = 2
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE of every document and back, as digests."""
    return bpe.round_trip(Tables(spark, root).documents, vocabulary("byte_bpe_50k.json"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix by source weights takes from every document."""
    return mixing.mix(Tables(spark, root).documents, MIX_WEIGHTS, MIX_TOTAL)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, tokens and keys in every document."""
    found = secrets.secrets(Tables(spark, root).documents, vocabulary=vocabulary("byte_bpe_50k.json"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = Tables(spark, root).documents
    model = language.fit(documents.filter(~language.held_out()))
    return language.identify(documents, model).select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.main_text(Tables(spark, root).pages).withColumn("n_chars", F.length("text").cast("long"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which web pages the URL rules and the link graph allow."""
    return url_filter.judge_urls(Tables(spark, root).pages, URL_RULES)


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Writes the token ids of every document to ORC files and checks what they hold."""
    path = staging_path(spark, "tokens")
    token_files.write_tokens(Tables(spark, root).documents, vocabulary("word_bpe_49k.json"), END_ID, path)
    return token_files.token_checksums(token_files.read_tokens(spark, path))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with the same text, and the one of each that stays."""
    return exact_dedup.exact_duplicates(Tables(spark, root).documents)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and the components of similar ones."""
    return simhash.near_duplicates(Tables(spark, root).documents, SHINGLE, RADIUS)


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Length, symbols and repetition of every document, and which ones are kept."""
    return repetition.quality(Tables(spark, root).documents)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat passages of benchmark items, and of which."""
    t = Tables(spark, root)
    found = decontamination.contamination(t.documents, t.benchmark)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
