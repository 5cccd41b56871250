"""From raw documents to token counts of a training corpus.

Five stages follow one another, each on all documents that the one before
kept: languages, exact copies, near copies, the mix of sources, and tokens.
Every stage but the last returns the columns of ``documents``.  Rows are told
apart by numbers of their own, so missing or repeated ids lose or multiply
nothing; an empty table passes all stages.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm import bpe, exact_dedup, language, mixing, simhash
from emporia.llm.queries import MIX_TOTAL, MIX_WEIGHTS, RADIUS, SHINGLE, vocabulary
from emporia.llm.rows import taken
from emporia.sources.staging import stage, staging_path


def is_stored_table(docs: DataFrame) -> bool:
    """Whether these are exactly the rows of one Parquet file or folder."""
    files = docs.inputFiles()
    if not files:
        return False
    file, read = unquote(files[0]), docs.sparkSession.read.schema(docs.schema)

    def same(path: str) -> bool:
        try:
            return docs.sameSemantics(read.parquet(path))
        except AnalysisException:  # no such path
            return False

    # Spark lists local files as file:///..., but tells such a path from a plain one.
    return any(same(path) for f in (file, file.removeprefix("file://")) for path in (f.rpartition("/")[0], f))


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row that stays the same, and the name of that column.

    In a stored table the number comes from the row's file and its place
    there, so nothing is written but the list of files.  Other rows are
    stored with a number.
    """
    name = "row"
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    if not is_stored_table(docs):
        return stage(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name
    origin = docs.metadataColumn("_metadata")
    files = stage(docs.select(origin["file_path"].alias("path")).distinct()
                  .select("path", (F.row_number().over(Window.orderBy("path")) - 1).cast("long").alias("file")), "files")
    placed = docs.withColumn(name, F.struct(origin["file_path"].alias("path"), origin["row_index"].alias("place")))
    number = F.shiftleft(files["file"], 33) + F.col(f"{name}.place")
    return placed.join(F.broadcast(files), F.col(f"{name}.path") == files["path"]).select(*(placed[c] for c in docs.columns), number.alias(name)), name


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a recognisable language: those without any letter, null texts included."""
    model = language.fit(docs.filter(~language.held_out()))
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    known = language.identify(docs.select(others, "text"), model, "others", keep_text=True).filter(F.col("lang_pred") != language.UNKNOWN)
    return known.select(*(F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group with equal texts, whether they have an id or not."""
    rows, number = numbered(docs)
    kept = exact_dedup.exact_duplicates(rows, number).filter("kept").select(number)
    return taken(rows, kept, number).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each component of similar texts."""
    rows, number = numbered(docs)
    kept = simhash.near_duplicates(rows, SHINGLE, RADIUS, number).filter(F.col(number) == F.col("component_id")).select(number)
    return taken(rows, kept, number).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as often as the mix of sources wants it; repeated documents are repeated rows."""
    rows, number = numbered(docs)
    return taken(rows, mixing.mix(rows, MIX_WEIGHTS, MIX_TOTAL, key=number), number, "copies").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the corpus, with proof that the tokens give back the texts."""
    return bpe.round_trip(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = staging_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
