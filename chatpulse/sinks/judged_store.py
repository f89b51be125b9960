"""The document store with moderators' verdicts.

Documents and verdicts are two keyed tables below one folder, joined when they are read. Verdicts
come all the time and for few documents, whose ids are spread over all buckets: kept apart, they
never cause a document's text to be written again. A verdict may come before its document; it shows
once the document is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.operators.moderation import latest_verdicts
from chatpulse.sinks.keyed_store import read_store, upsert

VERDICT_BUCKETS = 16


def store_documents(spark: SparkSession, root: str, docs: DataFrame) -> None:
    """Add documents, or replace those with the same doc_id; their verdicts stay."""
    upsert(spark, f"{root}/documents", docs, ["doc_id"])


def apply_labels(spark: SparkSession, root: str, labels: DataFrame) -> int:
    """Bring the verdicts up to date with a batch of labels; the number of documents whose verdict
    or its time changed.

    A label counts only if it is newer than what is stored (at equal times toxic wins), so batches may
    come in any order and size, and a repeated one writes nothing."""
    new = latest_verdicts(labels)
    stored = read_store(spark, f"{root}/verdicts", new)
    if stored is not None:
        before = stored.select("doc_id", F.struct("judged_at", "verdict").alias("before"))
        new = new.join(before, "doc_id", "left").where(F.col("before").isNull() | (F.struct("judged_at", "verdict") > F.col("before"))).drop("before")
    new = new.persist()
    try:
        changed = new.count()
        if changed:
            upsert(spark, f"{root}/verdicts", new, ["doc_id"], VERDICT_BUCKETS)
        return changed
    finally:
        new.unpersist()


def read_judged(spark: SparkSession, root: str) -> DataFrame | None:
    """All documents with verdict (1 toxic, 0 not) and judged_at, both null without a verdict; None
    before the first documents."""
    docs, found = read_store(spark, f"{root}/documents"), read_store(spark, f"{root}/verdicts")
    if docs is None:
        return None
    if found is None:
        return docs.withColumns({"verdict": F.lit(None).cast("int"), "judged_at": F.lit(None).cast("timestamp")})
    return docs.join(found, "doc_id", "left").select(*docs.columns, "verdict", "judged_at")
