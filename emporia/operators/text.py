"""Text jobs: search-phrase tokens and comment moderation.

Both compare texts with a word table.  Phrases are tokenized by one JVM
regular expression built from the dictionary of category names.
Comments are matched against the lexicon by joining their substrings of the
lexicon's word lengths with the words: every occurrence is found, overlapping
ones included, for lexicons of any size and texts of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.labels import last_segment
from emporia.operators.state import first_per_key


def read_word_list(words: DataFrame, column: str = "word") -> DataFrame:
    """Distinct words of a word-list table, exact text, without the empty entry."""
    w = F.col(column)
    return words.select(w.alias("word")).filter(w.isNotNull() & (w != "")).distinct()


def _java_quote(word: str) -> str:
    return "\\Q" + word.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def tokenizer_pattern(dictionary: DataFrame, column: str = "word") -> str:
    """Regex: longest dictionary word, else an ASCII letter/digit run, else one Han character.

    Words are grouped by their first character and tried longest first, so
    the match at each position is the longest dictionary word starting there,
    and only words with the right beginning are tried.
    """
    words = dictionary.select(F.col(column).alias("w")).filter(
        F.col("w").isNotNull() & (F.col("w") != "")).distinct()
    rests: dict[str, list[str]] = {}
    for row in words.collect():
        rests.setdefault(row.w[0], []).append(row.w[1:])
    alts = [_java_quote(first) + "(?:" + "|".join(_java_quote(w) if w else "" for w in sorted(rest, key=lambda w: (-len(w), w))) + ")"
            for first, rest in sorted(rests.items())] + ["[a-z0-9]+", r"\p{IsHan}"]
    return "(" + "|".join(alts) + ")"


def explode_keywords(df: DataFrame, text: str, pattern: str, out: str = "keyword") -> DataFrame:
    """One row per token of the lower-cased text, with its 1-based ``position``."""
    tokens = F.regexp_extract_all(F.lower(F.col(text)), F.lit(pattern), 1)
    keep = [c for c in df.columns if c != text]
    return df.select(*keep, F.posexplode(tokens).alias("position", out)).withColumn(
        "position", (F.col("position") + 1).cast("int"))


def category_dictionary(category: DataFrame) -> DataFrame:
    """The tokenizer dictionary: distinct lower-cased category names."""
    return category.select(F.lower(F.col("name")).alias("word")).filter(F.col("word").isNotNull()).distinct()


def moderate_exact(comments: DataFrame, words: DataFrame, key=("order_id", "ts_ms"),
                   order=("comment_offset", "order_offset")) -> DataFrame:
    """Grade P0 where the last ASCII-comma segment of the comment is a listed word.

    Repeats of ``key`` are dropped first (lowest ``order`` stays).  The word
    table is joined on the segment, so its size is not limited.
    """
    rows = first_per_key(comments, list(key), [c for c in order if c in comments.columns])
    seg = rows.withColumn("_seg", last_segment(F.col("comment_txt"), ","))
    lex = read_word_list(words).select(F.col("word").alias("_seg"), F.col("word").alias("_hit"))
    j = seg.join(lex, "_seg", "left")
    hit = F.col("_hit").isNotNull()
    return j.select(
        "order_id", "ts_ms", "user_id", F.col("info_consignee").alias("consignee"), "ds",
        F.col("comment_txt").alias("msg"),
        F.when(hit, 1).otherwise(0).alias("is_violation"),
        F.when(hit, "P0").otherwise("").alias("violation_grade"),
        F.when(hit, F.col("_hit")).otherwise("").alias("violation_msg"))


def find_words(texts: DataFrame, key: list[str], text: str, words: DataFrame) -> DataFrame:
    """Every lexicon word occurring in each text: ``key..., hits`` (array).

    Hits are ordered by first position, then longer words first.  Each text
    position yields its substrings of the lengths that lexicon words have,
    and those are equi-joined with the words.  Candidates per position are
    bounded by the number of distinct word lengths, whatever the lexicon's
    size, each matches at most one word, and nothing is truncated.
    """
    lex = read_word_list(words)
    # The distinct word lengths: at most as many as the longest word has characters.
    lengths = sorted(r.n for r in lex.select(F.length("word").alias("n")).distinct().collect())
    hit_type = "array<string>"
    if not lengths:
        return texts.select(*key, F.array().cast(hit_type).alias("hits")).filter(F.lit(False))
    # Cut from an array of characters, a word costs its own length wherever it stands in the text.
    rows = (texts.filter(F.col(text).isNotNull() & (F.length(text) > 0))
            .select(*key, F.split(F.col(text), "").alias("_chars")))

    def words_at(i):
        fitting = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: i + n - 1 <= F.size("_chars"))
        return F.transform(fitting, lambda n: F.struct(i.alias("_i"), n.alias("_n"), F.array_join(F.slice("_chars", i, n), "").alias("word")))

    cand = rows.select(*key, F.inline(F.flatten(F.transform(F.sequence(F.lit(1), F.size("_chars")), words_at))))
    found = cand.join(lex, "word", "inner")
    first = found.groupBy(*key, "word").agg(F.min("_i").alias("_p"), F.first("_n").alias("_n"))
    hits = first.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("_p", (-F.col("_n")).alias("_ln"), "word"))).alias("_h"))
    return hits.select(*key, F.transform("_h", lambda x: x["word"]).alias("hits"))


def with_hits(graded: DataFrame, words: DataFrame, key=("order_id", "ts_ms")) -> DataFrame:
    """Grades P1 the comments not graded P0 that contain lexicon words, listed in ``hits``."""
    todo = graded.filter(F.col("violation_grade") != "P0")
    j = graded.join(find_words(todo.select(*key, "msg"), list(key), "msg", words), list(key), "left")
    return j.withColumn("violation_grade", F.when(F.col("hits").isNotNull(), "P1").otherwise(F.col("violation_grade")))


def moderate_contains(graded: DataFrame, words: DataFrame, key=("order_id", "ts_ms")) -> DataFrame:
    """Grade P1 the comments not graded P0 that contain lexicon words anywhere."""
    return with_hits(graded, words, key).select(
        *key, "user_id", "msg", "is_violation", "violation_grade",
        F.coalesce(F.array_join("hits", ", "), F.col("violation_msg")).alias("violation_msg"))


def violating_users(comments: DataFrame) -> DataFrame:
    """Users with graded comments: how many, which words, and when.

    Input: comments with ``hits`` (:func:`with_hits`).  ``words`` holds each
    listed word once, by code point; its length is bounded by the lexicon.
    """
    grade = F.col("violation_grade")
    found = F.when(grade == "P0", F.array("violation_msg")).otherwise(F.col("hits"))
    # One row per word; the first one stands for its comment.
    rows = comments.filter(F.col("user_id").isNotNull()).select(
        "user_id", grade.alias("grade"), "ts_ms", F.posexplode_outer(found).alias("pos", "word"))
    one = F.coalesce(F.col("pos"), F.lit(0)) == 0
    users = rows.groupBy("user_id").agg(
        F.count_if(one & (F.col("grade") == "P0")).alias("p0_ct"),
        F.count_if(one & (F.col("grade") == "P1")).alias("p1_ct"), F.count_if(one).alias("comment_ct"),
        F.array_sort(F.collect_set("word")).alias("words"),
        F.min(F.when(F.col("word").isNotNull(), F.col("ts_ms"))).alias("first_ms"),
        F.max(F.when(F.col("word").isNotNull(), F.col("ts_ms"))).alias("last_ms"))
    return users.filter(F.col("p0_ct") + F.col("p1_ct") > 0)
