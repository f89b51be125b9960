"""Ranked word search over whole documents with hashed max-sketches.

A sketch folds a document's words into cells: each keeps the largest number of occurrences among
the words that hash to it. As impacts grow with occurrences, looking up a query's words in the
cells gives an upper bound of the document's score. The documents with the highest bounds are
scored exactly, which gives a threshold for each query; then all documents whose bound reaches it
are, in order of falling bounds, while the threshold rises.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chatpulse.llm.corpus import small_batches, text_bytes, texts, written
from chatpulse.llm.tokens import words_of

JOB = "lexical_search"
CELLS = 1 << 16
#: Counts from here on are kept as this, and bounded by the highest impact there is.
MANY = 255
SKETCH = "row_id long, doc_id long, text string, n_terms long, cells binary, counts binary"
#: Terms are runs of ASCII letters (in lower case), digits and all characters beyond ASCII.
TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256)], np.uint8)


def terms_of(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts in a row, and where those of each text begin and end."""
    data, offsets = text_bytes(column)
    cleaned = pa.Array.from_buffers(pa.large_string(), len(column), [None, pa.py_buffer(offsets), pa.py_buffer(TERM_BYTES[data])])
    return words_of(cleaned)


def _counted(rows: np.ndarray, codes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of row and code (below `width`), and how often each occurs."""
    pairs, counts = np.unique(rows * width + codes, return_counts=True)
    return pairs // width, pairs % width, counts


def impact(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What `count` occurrences are worth in a document of relative length `length` (100: average)."""
    return 1_000_000_000 * count // (1000 * count + 8 * length)


@dataclass
class Queries:
    """A block of queries as matrices, made for one corpus. `terms` are their distinct terms."""
    terms: pa.Array
    uses: np.ndarray  # term x query: occurrences, then these times the term's weight
    n_docs: int = 0
    n_terms: int = 0

    def relative_length(self, n_terms: np.ndarray) -> np.ndarray:
        return 25 + 75 * n_terms * self.n_docs // max(self.n_terms, 1)

    def weigh(self, n_docs: int, n_terms: int, holding: dict[int, int]) -> None:
        """Give each term its weight, from the number of documents that hold it. Whole numbers in
        doubles are exact below 2^53, and much faster to multiply."""
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(self.terms))], np.int64)
        self.uses, self.n_docs, self.n_terms = self.uses * weights[:, None], n_docs, n_terms
        if self.uses.sum(0).max(initial=0) < 2**53 // 10**6:
            self.uses = self.uses.astype(float)

    def cells(self) -> tuple[np.ndarray, np.ndarray]:
        """For each of the CELLS its place among those in use, or -1; and cell x query of weights."""
        used, place = np.unique(_cells(self.terms), return_inverse=True)
        lookup, weights = np.full(CELLS, -1), np.zeros((len(used), self.uses.shape[1]), self.uses.dtype)
        lookup[used] = np.arange(len(used))
        np.add.at(weights, place, self.uses)
        return lookup, weights


def _cells(terms: pa.Array) -> np.ndarray:
    return (pd.util.hash_array(np.array(terms.to_pylist(), object), categorize=False) % CELLS).astype(np.int64)


def _query_block(rows: list[pa.RecordBatch]) -> Queries:
    terms, bounds = terms_of(pa.concat_arrays([r.column("text") for r in rows]))
    coded = terms.dictionary_encode()
    uses = np.zeros((len(coded.dictionary), len(bounds) - 1), np.int64)
    np.add.at(uses, (coded.indices.to_numpy(), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))), 1)
    return Queries(coded.dictionary, uses)


def _sketched(terms: pa.Array):
    """SKETCH rows of documents. Each batch also has one row without row_id that tells, as cells and
    counts, how many of its documents hold which of `terms`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 8 << 20):
            words, bounds = terms_of(batch.column("text"))
            coded = words.dictionary_encode()
            rows = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            rows, codes, counts = _counted(rows, coded.indices.to_numpy().astype(np.int64), max(len(coded.dictionary), 1))
            asked = pc.fill_null(pc.index_in(coded.dictionary, value_set=terms), -1).to_numpy()[codes]
            held, holding = np.unique(asked[asked >= 0], return_counts=True)
            # Order by row, cell and count: the last of each cell is its largest.
            place = rows * CELLS + _cells(coded.dictionary)[codes]
            order = np.argsort(place * (MANY + 1) + np.minimum(counts, MANY))
            last = np.append(np.diff(place[order]) > 0, True)[:len(order)]
            place, counts = place[order][last], np.minimum(counts, MANY)[order][last].astype(np.uint8)
            ends = np.searchsorted(place, np.arange(batch.num_rows + 1) * CELLS)
            parts = [[a[x:y].tobytes() for x, y in zip(ends, ends[1:])] for a in ((place % CELLS).astype("<u2"), counts)]
            yield pa.RecordBatch.from_arrays([batch.column("row_id"), batch.column("doc_id"), batch.column("text"), pa.array(np.diff(bounds)),
                                              pa.array(parts[0], pa.binary()), pa.array(parts[1], pa.binary())], names=[f.split()[0] for f in SKETCH.split(", ")])
            yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.string()), pa.nulls(1, pa.int64()), pa.array(
                [held.astype("<i8").tobytes()], pa.binary()), pa.array([holding.astype("<i8").tobytes()], pa.binary())], names=[f.split()[0] for f in SKETCH.split(", ")])
    return run


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """term and documents from the rows without row_id that _sketched adds."""
    for batch in batches:
        for held, holding in zip(batch.column("cells").to_pylist(), batch.column("counts").to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(x, "<i8")) for x in (held, holding)], names=["term", "n"])


def _upper_bounds(queries: Queries, lookup: np.ndarray, weights: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """row x query: no document scores more."""
    cells, counts = (np.frombuffer(b"".join(batch.column(c).to_pylist()), kind) for c, kind in (("cells", "<u2"), ("counts", np.uint8)))
    rows = np.repeat(np.arange(batch.num_rows), pc.binary_length(batch.column("counts")).to_numpy())
    place = lookup[cells]
    rows, place, counts = rows[place >= 0], place[place >= 0], counts[place >= 0].astype(np.int64)
    length = queries.relative_length(batch.column("n_terms").to_numpy())
    table = np.zeros((batch.num_rows, len(weights)), weights.dtype)
    table[rows, place] = np.where(counts < MANY, impact(counts, length[rows]), 10**6)
    return table @ weights


def _scores(queries: Queries, batch: pa.RecordBatch) -> np.ndarray:
    """row x query: the exact scores."""
    words, bounds = terms_of(batch.column("text"))
    asked = pc.fill_null(pc.index_in(words, value_set=queries.terms), -1).to_numpy()
    rows, terms, counts = _counted(np.repeat(np.arange(batch.num_rows), np.diff(bounds))[asked >= 0], asked[asked >= 0].astype(np.int64), len(queries.terms))
    length = queries.relative_length(np.diff(bounds))
    table = np.zeros((batch.num_rows, len(queries.terms)), queries.uses.dtype)
    table[rows, terms] = impact(counts, length[rows])
    return (table @ queries.uses).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int, at_least: np.ndarray, name: str) -> pa.RecordBatch:
    """The k best rows of each query that reach `at_least`, ties to the smaller id."""
    row, query = np.nonzero((scores > 0) & (scores >= at_least))
    order = np.lexsort((ids[row], -scores[row, query], query))
    row, query = row[order], query[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    row, query = row[best], query[best]
    return pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids[row]), pa.array(scores[row, query].astype(np.int64))], names=["query", name, "score"])


def _search_block(sketches: DataFrame, queries: Queries, k: int, batch_rows: int = 1024) -> DataFrame:
    """query, doc_id, score: among them the k best documents of each query."""
    spark = sketches.sparkSession
    docs = sketches.where("row_id IS NOT NULL")
    size = docs.where("n_terms > 0").agg(F.count("*").alias("n"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    held = sketches.where("row_id IS NULL").select("cells", "counts").mapInArrow(_held, "term long, n long")
    queries.weigh(size.n, size.terms, {r.term: r.n for r in held.groupBy("term").agg(F.sum("n").alias("n")).collect()})  # the block's terms
    lookup, weights = queries.cells()
    shared = spark.sparkContext.broadcast((queries, lookup, weights))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, batch_rows):
                part = batch.slice(at, batch_rows)
                yield _best(_upper_bounds(*shared.value, part), part.column("row_id").to_numpy(), k, np.zeros(1), "row_id")

    highest = Window.partitionBy("query").orderBy(F.desc("score"), "row_id")
    seeds = (docs.select("row_id", "n_terms", "cells", "counts").mapInArrow(first, "query long, row_id long, score long")
             .withColumn("place", F.row_number().over(highest)).where(F.col("place") <= k).select("row_id").distinct())

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield _best(_scores(shared.value[0], batch), batch.column("row_id").to_numpy(), k, np.zeros(1), "row_id")

    seeds = written(seeds, JOB)  # at most k rows for each query of the block
    reached = (docs.select("row_id", "text").join(F.broadcast(seeds), "row_id").mapInArrow(exact, "query long, row_id long, score long")
               .withColumn("place", F.row_number().over(highest)).where(F.col("place") == k).select("query", "score").collect())
    start = np.ones(weights.shape[1])
    for r in reached:
        start[r.query] = r.score

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = start.copy()  # the k-th best score of each query so far: it only rises
        for whole in batches:
            for at in range(0, whole.num_rows, batch_rows):
                batch = whole.slice(at, batch_rows)
                bounds = _upper_bounds(*shared.value, batch)
                order = np.argsort(-(bounds / least).max(1), kind="stable")
                for part in np.array_split(order, max(1, len(order) // 64)):
                    part = np.sort(part[(bounds[part] >= least).any(1)])
                    if not len(part):
                        break
                    found = batch.take(pa.array(part))
                    for few in small_batches([found]):
                        scores = _scores(shared.value[0], few)
                        yield _best(scores, few.column("doc_id").to_numpy(), k, least, "doc_id")
                        if len(scores) >= k:
                            least = np.maximum(least, np.partition(scores, -k, axis=0)[-k])
    return docs.where("doc_id IS NOT NULL AND n_terms > 0").select("doc_id", "text", "n_terms", "cells", "counts").mapInArrow(rest, "query long, doc_id long, score long")


def _blocks(queries: DataFrame, size: int) -> Iterator[list]:
    """The queries in lists of at most `size`, of which the driver holds one at a time."""
    block = []
    for row in queries.toLocalIterator():
        block.append(row)
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "item_id", block_queries: int = 1024) -> DataFrame:
    """The k best documents of each query by their words: `id_col`, rank (from 1), doc_id, score.

    Each row of `queries` (`id_col`, text) asks with all its terms, repeats included. A rare term weighs
    more, and the second occurrence in a document less than the first, all the less the shorter the
    document. Scores are whole numbers; those of 0 are left out, equal ones ranked by doc_id. A null
    text has no terms. Rows that repeat a doc_id are documents of their own, those without one only
    count for the weights. Equal rows of `queries` are one. Empty tables give an empty result.
    Queries are worked off in blocks, each with a pass over all documents."""
    spark, result = docs.sparkSession, None
    queries = queries.select(F.col(id_col).alias("id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    rows = texts(docs).withColumn("row_id", F.monotonically_increasing_id())
    for block in _blocks(queries, block_queries):
        asked = _query_block([pa.record_batch({"text": pa.array([r.text for r in block], pa.string())})])
        terms = spark.sparkContext.broadcast(asked.terms)
        sketches = written(rows.mapInArrow(lambda batches: _sketched(terms.value)(batches), SKETCH), JOB)
        names = spark.createDataFrame([(n, r.id) for n, r in enumerate(block)], f"query long, {id_col} {queries.schema['id'].dataType.simpleString()}")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        found = _search_block(sketches, asked, k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        found = written(found.join(F.broadcast(names), "query").select(id_col, "rank", "doc_id", "score"), JOB)
        result = found if result is None else result.unionByName(found)
    return result if result is not None else spark.createDataFrame([], f"{id_col} {queries.schema['id'].dataType.simpleString()}, rank int, doc_id long, score long")
