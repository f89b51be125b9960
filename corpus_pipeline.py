"""Prepare a text corpus for training: filter, deduplicate, redact and pack documents.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last return the
columns of documents. run() writes each stage's result and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm import line_dedup, near_duplicates, packing, personal_data, quality
from chatpulse.llm.corpus import written
from chatpulse.llm.tokens import tokenizer_path
from chatpulse.sources.tables import read_table


def _with_text(rows: DataFrame, columns: list[str], text) -> DataFrame:
    """The documents in the struct `row` with another text, and its length where they had one."""
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return rows.select(*(new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in columns))


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text the quality classifier takes for good."""
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.where_good(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the long lines that newer ones repeat."""
    return _with_text(line_dedup.dedup_lines(docs), docs.columns, F.array_join("kept", "\n"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, that with the smallest doc_id. Rows that repeat a
    doc_id or lack one are told apart."""
    # The number of a row must be the same whenever it is read: it is written with the row.
    rows = written(docs.select(F.monotonically_increasing_id().alias("nr"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")), "near_duplicates")
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col("nr").alias("doc_id"), "row.text"))
    groups = written(groups.select(F.col("doc_id").alias("nr"), "component_id"), "near_duplicates")
    shared = groups.join(groups.where("nr != component_id").select("component_id").distinct(), "component_id")
    members = shared.join(rows.select("nr", "row.doc_id"), "nr")
    best = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "nr")).getField("nr").alias("best"))
    others = shared.join(best, "component_id").where("nr != best").select("nr")
    return rows.join(others, "nr", "left_anti").select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets."""
    found = personal_data.find_personal_data(docs)
    return _with_text(found, docs.columns, personal_data.redact(F.col("row.text"), F.col("spans")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus_pipeline/{name.replace(' ', '_')}")
    return docs
