"""Exact deduplication as a stream with state on disk.

Every document passes a streaming aggregation keyed by the digest of its
normalised text.  Its state lives in RocksDB, never expires, and holds for
each digest the smallest key, where that text is stored, and how many
documents had it.  Documents whose digest others have as well are grouped by
the text itself, which compares all bytes; texts that only share a digest
form groups of their own.

All steps are DataFrame operations.  The stream takes up new files where its
checkpoint left off, so more documents can follow without a second look at
the old ones.

Defined results: a null text equals an empty one; texts are equal if they
are identical after every run of white space became one space; the smallest
key stays, a null key only if there is no other; of rows that share key and
text, one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.rows import taken
from emporia.llm.words import SPACE
from emporia.sources.staging import stage, staging_path

#: State on disk.  Without preallocated files a state store takes the space of its keys, not megabytes whatever it holds.
STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
         "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}


def normalised(text: str) -> Column:
    """A text with each run of white space replaced by one space; null becomes empty."""
    return F.coalesce(F.regexp_replace(text, f"[{SPACE}]+", " "), F.lit(""))


def _first() -> Column:
    """The row that stays, to aggregate: the smallest key, nulls last, and of equal keys one row."""
    return F.min(F.struct(F.col("key").isNull().alias("missing"), "key", "locator"))


def keep_state(digests: DataFrame, path: str) -> DataFrame:
    """Runs a stream of ``digest``, ``key`` and ``locator`` to its present end and returns the state of every digest.

    ``path`` holds the stream's checkpoint and the changed states of each
    batch; a further call with it carries on.  A batch that runs twice
    writes the same states again, which changes nothing.
    """
    spark = digests.sparkSession
    state = (digests.groupBy("digest").agg(_first().alias("row"), F.count("*").alias("documents"))
             .select("digest", F.struct("row.key", "row.locator").alias("first"), "documents"))

    def changed(batch: DataFrame, number: int) -> None:
        batch.write.mode("append").parquet(f"{path}/states/batch={number}")

    schema = f"digest binary, first struct<key:{digests.schema['key'].dataType.simpleString()},locator:string>, documents long"
    # An empty first output, so that a stream without documents has a state as well.
    spark.createDataFrame([], schema).write.mode("append").parquet(f"{path}/states/batch=-1")
    before = {name: spark.conf.get(name, None) for name in STORE}
    for name, value in STORE.items():
        spark.conf.set(name, value)
    try:
        (state.writeStream.outputMode("update").option("checkpointLocation", f"{path}/checkpoint")
         .trigger(availableNow=True).foreachBatch(changed).start().awaitTermination())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    states = spark.read.schema(f"{schema}, batch long").parquet(f"{path}/states")
    return (states.groupBy("digest").agg(F.max_by(F.struct("first", "documents"), "batch").alias("last"))
            .select("digest", "last.first", "last.documents"))


def exact_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", digest=lambda text: F.unhex(F.sha2(text, 256))) -> DataFrame:
    """One row per document: its key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the smallest key with the same text.  ``digest`` maps the
    normalised text to binary; the result is the same with a weak one.
    """
    spark = df.sparkSession
    texts = df.select(F.col(key).alias("key"), normalised(text).alias("text"), F.monotonically_increasing_id().cast("string").alias("locator"))
    arrived = staging_path(spark, "digests")
    texts.select("key", "locator", digest(F.col("text")).alias("digest"), F.unhex(F.sha2("text", 256)).alias("sha"), "text").write.parquet(arrived)
    seen = spark.read.parquet(arrived)
    states = stage(keep_state(spark.readStream.schema(seen.drop("sha", "text").schema).parquet(arrived), staging_path(spark, "dedup-state")), "digest-states")

    # Texts of digests that several documents have; a digest with more than one of them is shared by chance.
    shared = states.filter("documents > 1").select("digest")
    numbers = F.col("locator").cast("long").alias("number")
    several = seen.select("digest", numbers).join(shared, "digest", "left_semi")
    texts_of = taken(seen.select("digest", "text", numbers), several, "number").select("digest", "text").distinct()
    clashes = stage(texts_of.groupBy("digest").count().filter("count > 1").select("digest"), "digest-clashes")
    clashing = seen.select("digest", "text", "key", "locator").join(clashes, "digest", "left_semi")
    own = clashing.groupBy("digest", "text").agg(_first().alias("row"), F.count("*").alias("own_size"))
    others = (clashing.select("digest", "text", "locator").join(own, ["digest", "text"])
              .select("locator", F.struct("row.key", "row.locator").alias("own"), "own_size"))
    return (seen.drop("text").join(states, "digest").join(others, "locator", "left")
            .withColumn("stays", F.coalesce("own", "first"))
            .select(F.col("key").alias(key),
                    F.col("stays.key").alias("keep_id"),
                    F.coalesce("own_size", "documents").alias("group_size"),
                    F.lower(F.hex("sha")).alias("text_sha256"),
                    (F.col("stays.locator") == F.col("locator")).alias("kept")))
