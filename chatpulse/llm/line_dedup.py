"""Removal of lines that many documents share, with DataFrame functions only.

Documents are worked off in batches. What has been seen is kept in sorted runs of line hashes, like
the levels of a log-structured store: each batch anti-joins its lines with the runs and adds those
seen for the first time as a run of its own, so every line is in one run only. Two runs of one level are
merged into one of the next level. All runs have the same hash buckets, so neither the joins nor the
merging shuffles a run again; only a new batch's lines are shuffled.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.corpus import written
from chatpulse.session import work_dir

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["hash_a", "hash_b"]
#: Lines in a hash bucket of the runs, as long as Spark allows so many buckets in a table.
BUCKET_LINES, MOST_BUCKETS = 250_000, 100_000


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """hash_a, hash_b (128 bits of the line's key), doc_id, version (of its text) and place of each long line."""
    trimmed = docs.select("doc_id", F.xxhash64("text").alias("version"),
                          F.posexplode(F.transform(_lines(F.col("text")), lambda x: F.btrim(x, F.lit(SPACE)))).alias("place", "line"))
    key = F.translate("line", UPPER, LOWER)
    return (trimmed.where(F.char_length("line") >= min_chars)
            .select(F.xxhash64(key).alias("hash_a"), F.xxhash64(F.lit(1), key).alias("hash_b"), "doc_id", "version", "place"))


def _union(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


class LineRuns:
    """In how many documents each line is, and the newest of them, kept in sorted runs.

    Batches may come in any order and at any time; a document's lines must come in one batch. Each
    batch has hash_a, hash_b and doc_id, and may repeat rows."""

    def __init__(self, buckets: int):
        self.buckets = buckets
        self.levels: list[list[DataFrame]] = [[]]
        self.repeats: list[DataFrame] = []  # counts of lines that an earlier batch had first

    def _written(self, rows: DataFrame) -> DataFrame:
        """The rows as a table in hash buckets, each sorted by key."""
        spark, name = rows.sparkSession, f"line_run_{uuid.uuid4().hex}"
        rows.write.bucketBy(self.buckets, *KEY).sortBy(*KEY).option("path", work_dir(spark, "line_dedup")).saveAsTable(name)
        table = spark.table(name)
        spark.sql(f"DROP TABLE {name}")  # from the catalog only; the files stay for the readers of `table`
        return table

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return self._written(rows.repartition(self.buckets, *KEY))

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _merged(self, one: DataFrame, other: DataFrame) -> DataFrame:
        """Two runs, which have no line in common, as one."""
        other = other.select(*KEY, F.col("n_docs").alias("other_n"), F.col("keeper").alias("other_keeper"))
        return self._written(one.join(other.hint("merge"), KEY, "full").select(
            *KEY, F.coalesce("n_docs", "other_n").alias("n_docs"), F.coalesce("keeper", "other_keeper").alias("keeper")))

    def add(self, lines: DataFrame) -> None:
        for depth, level in enumerate(self.levels):
            if len(level) == 2:
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(self._merged(*level))
                level.clear()
        own = self._dealt(lines.groupBy(*KEY, "doc_id").agg(F.count("*")).groupBy(*KEY)
                          .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")))
        runs = [run.select(*KEY).hint("merge") for run in self._runs()]
        if runs:
            self.repeats.append(written(_union([own.join(run, KEY, "left_semi") for run in runs]), "line_dedup"))
            own = self._written(reduce(lambda new, run: new.join(run, KEY, "left_anti"), runs, own))
        self.levels[0].append(own)

    def shared(self, min_docs: int) -> DataFrame:
        """hash_a, hash_b, n_docs and keeper (the largest doc_id) of lines in at least `min_docs` documents."""
        runs = self._runs()
        if self.repeats:
            again = self._dealt(_union(self.repeats).groupBy(*KEY).agg(F.sum("n_docs").alias("more"), F.max("keeper").alias("newer")))
            runs = [run.join(again.hint("merge"), KEY, "left").select(
                *KEY, (F.col("n_docs") + F.coalesce("more", F.lit(0))).alias("n_docs"), F.greatest("keeper", "newer").alias("keeper")) for run in runs]
        return _union(runs).where(F.col("n_docs") >= min_docs)


def _tally(lines: DataFrame, batches: int) -> LineRuns:
    """The runs of all lines, built up batch by batch, the newest documents first."""
    ends = lines.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    low, high = ends[0] or 0, ends[1] or 0
    step = (high - low) // batches + 1
    runs = LineRuns(min(1 + ends[2] // BUCKET_LINES, MOST_BUCKETS))
    for nr in reversed(range(batches)):
        runs.add(lines.where(F.col("doc_id").between(low + nr * step, low + (nr + 1) * step - 1)))
    return runs


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    r"""Find the lines to keep: `row` (all columns of the document), `lines` and `kept` (arrays).

    A text is split at \n. Lines are equal if they are so without the white space at their ends and
    with A-Z in lower case. Lines of at least `min_chars` characters that stand in at least
    `min_docs` documents go, except from the document with the largest doc_id. A null or empty text
    is one empty line. Rows without a doc_id keep all lines and count for none; rows that repeat a
    doc_id are one document. Other columns may have any names. An empty table gives an empty result."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))
    lines = written(_hashed_lines(rows.where("doc_id is not null"), min_chars), "line_dedup")
    # Written first: a join with a table, unlike one with an aggregate, is split where one line is very common.
    repeated = written(_tally(lines, batches).shared(min_docs), "line_dedup")
    dropped = (lines.join(repeated, KEY).where("doc_id != keeper")
               .groupBy("doc_id", "version").agg(F.collect_set("place").alias("dropped")))
    found = rows.withColumn("version", F.xxhash64("text")).join(dropped, ["doc_id", "version"], "left").withColumn("lines", _lines(F.col("text")))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.transform(places, lambda i: F.get("lines", i)))
    return found.select("row", "lines", kept.alias("kept"))
