"""From raw documents to packed training sequences.

Stages run in order. Each gets the documents that the one before kept, written as a table, and
all but the last return documents again. The first one gives every row a number of its own, by
which all stages tell documents apart: a ``doc_id`` may be null or stand in several rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.bpe import vocabulary_path
from feedyard.llm.jaccard_join import similar_documents
from feedyard.llm.language_id import UNDETERMINED, identify, train
from feedyard.llm.line_dedup import without_repeated_lines
from feedyard.llm.packing import pack_documents
from feedyard.llm.secret_scan import find_secrets, redact
from feedyard.llm.storage import stored

ROW = "row_number"  # the column that tells documents apart


def _with_text(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``docs`` with the texts of ``texts`` (doc_id, text), and n_chars to match.

    The doc_id of ``texts`` is the row number in ``docs``.
    """
    new = texts.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text"))
    columns = {"text": F.col("_text"), "n_chars": F.length("_text").cast("bigint")}
    return docs.join(new, F.col(ROW) == F.col("_id")).withColumns(columns).select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with an identified language, and write it to ``lang``.

    Texts without letters go.
    """
    # Stored, so that a row has the same number wherever it is read again.
    docs = stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "documents")
    found = identify(docs, train(docs.select(F.col(ROW).alias("id"), "text", "lang")), id_column=ROW)
    kept = found.where(F.col("lang_pred") != UNDETERMINED).select(F.col("doc_id").alias("_id"), "lang_pred")
    return docs.join(kept, F.col(ROW) == F.col("_id")).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near-equal lines; documents without a line of their own go."""
    left = without_repeated_lines(docs, id_column=ROW)
    return _with_text(docs, left.where((F.col("n_removed") == 0) | (F.trim(F.replace("text", F.lit("\n"), F.lit(""))) != "")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    groups = similar_documents(docs, id_column=ROW).where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(ROW))
    return docs.join(groups, ROW, "left_semi")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in texts; every document stays."""
    found = find_secrets(docs, id_column=ROW).where(F.size("spans") > 0)
    new = stored(redact(found), "redacted").select(F.col("doc_id").alias("_id"), F.col("text").alias("_text"))
    text = F.coalesce("_text", "text")
    return (docs.join(new, F.col(ROW) == F.col("_id"), "left")
            .withColumns({"text": text, "n_chars": F.length(text).cast("bigint")}).select(docs.columns))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences. Pieces keep doc_id and the row number."""
    pieces = pack_documents(docs.select(F.struct("doc_id", ROW).alias("doc_id"), "text"), vocabulary_path())
    return pieces.select("doc_id.*", *[name for name in pieces.columns if name != "doc_id"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("lines", distinct_lines),
    ("documents", distinct_documents),
    ("secrets", without_secrets),
    ("sequences", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
