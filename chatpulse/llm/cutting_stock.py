"""Packing documents into padded training sequences as a cutting-stock problem.

The histogram of the pieces' lengths, in classes of a few tokens, is all that the plan needs: a
linear program says how often each pattern (so many pieces of this class, so many of that) is
used. Its patterns are generated on demand by a knapsack whose values are the program's prices.
The rounded numbers deal out the pieces by their rank within their class. A piece may also join a
pool that is cut where sequences end, at a price that makes this rare.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chatpulse.llm.corpus import small_batches, texts, written
from chatpulse.llm.tokens import encode_words, load_encoder, tokenizer_text

JOB = "cutting_stock"
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PLACED = f"{PIECE}, sequence_id long, offset long"
PLACE = "class int, first long, last long, copies int, sequence long, place long"


def best_pattern(sizes: np.ndarray, values: np.ndarray, room: int) -> np.ndarray:
    """How many pieces of each size (ascending) to put into `room` for the highest total value."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(room + 1), "right")
    for s in range(int(sizes[0]), room + 1):
        worth = best[s - sizes[:fitting[s]]] + values[:fitting[s]]
        i = int(worth.argmax())
        best[s], last[s] = (worth[i], i) if worth[i] > best[s - 1] + 1e-9 else (best[s - 1], -1)
    pattern, s = np.zeros(len(sizes), np.int64), room
    while s > 0:
        if last[s] < 0:
            s -= 1
        else:
            pattern[last[s]] += 1
            s -= sizes[last[s]]
    return pattern


def pattern_program(sizes: np.ndarray, counts: np.ndarray, room: int, pool_price: float) -> list[tuple[float, np.ndarray]]:
    """The patterns of the cheapest packing and how often each is used, as fractions, by the simplex
    method. A pattern costs `room`; a piece in the pool costs its size and `pool_price` of it."""
    inverse, cost = np.eye(len(sizes)), sizes * (1 + pool_price)
    used = counts + np.linspace(0, 1e-3, len(sizes))  # no two alike, or the method could run in a circle
    patterns: list[np.ndarray | None] = [None] * len(sizes)
    while True:
        prices = cost @ inverse
        pattern = best_pattern(sizes, prices, room)
        if prices @ pattern <= room * 1.001:
            return [(u, p) for u, p in zip(used, patterns) if p is not None]
        change = inverse @ pattern
        steps = np.where(change > 1e-9, used / np.maximum(change, 1e-9), np.inf)
        out = int(steps.argmin())
        used, step = used - steps[out] * change, steps[out]
        used[out], cost[out], patterns[out] = step, room, pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row


def plan_sequences(histogram: dict[int, int], size: int, width: int, pool_price: float) -> tuple[list[tuple], int, int]:
    """Rows of PLACE, the number of whole sequences, and the tokens in the pool.

    Pieces of class c (lengths above (c - 1) * width, up to c * width) are ranked by length. Those
    from rank `first` to before `last` lie `copies` to a sequence, from number `sequence` on; or,
    where that is null, one after the other in the pool from `place` on. Pieces of `size` are a class
    of their own, each a sequence."""
    full = histogram.get(size, 0)
    rows, sequences, pool = [(size // width + 1, 0, full, 1, 0, None)] if full else [], full, 0
    lengths = np.array(sorted(histogram.keys() - {size}), np.int64)
    numbers = np.array([histogram[n] for n in lengths.tolist()], np.int64)
    classes, at = np.unique(-(-lengths // width), return_inverse=True)
    counts = np.bincount(at, numbers, len(classes)).astype(np.int64)
    dealt = np.zeros_like(counts)
    for _ in range(3):  # what rounding leaves over is planned again
        left = np.flatnonzero(counts > dealt)
        if not len(left):
            break
        for used, pattern in sorted(pattern_program(classes[left], (counts - dealt)[left], size // width, pool_price), key=lambda p: -p[0]):
            kinds = left[pattern > 0]
            copies = pattern[pattern > 0]
            times = int(min(np.ceil(used - 0.01), ((counts - dealt)[kinds] // copies).min()))
            if times > 0:
                for c, n in zip(kinds, copies.tolist()):
                    rows.append((int(classes[c]), int(dealt[c]), int(dealt[c]) + times * n, n, sequences, None))
                    dealt[c] += times * n
                sequences += times
    for c in range(len(classes)):
        rank = 0
        for length, n in zip(lengths[at == c].tolist(), numbers[at == c].tolist()):
            first = max(rank, int(dealt[c]))
            rank += n
            if first < rank:  # within the pool, pieces of one length are evenly spaced
                rows.append((int(classes[c]), first, rank, None, None, pool))
                pool += (rank - first) * length
    return rows, sequences, pool


def _token_pieces(docs: DataFrame, model: Broadcast, size: int, end_id: int) -> DataFrame:
    """The documents' ids, closed by `end_id` and cut at multiples of `size`: PIECE and version."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, offsets = encode_words(load_encoder(model.value), batch.column("text"), end_id)
            data, rows = memoryview(ids.astype("<u4")), []
            for doc_id, version, a, b in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "version")), offsets.tolist(), offsets[1:].tolist()):
                rows.extend((doc_id, at - a, min(size, b - at), zlib.crc32(data[at:min(at + size, b)]), b - a, version) for at in range(a, b, size))
            yield _columns(rows, f"{PIECE}, version long")
    return docs.mapInArrow(cut, f"{PIECE}, version long")


def _columns(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(len(names))], names=names)


def _cut_pool(model: Broadcast, size: int, end_id: int, sequences: int, pool: int):
    """Cut pieces (PIECE, place, and their documents' text) where the pool's sequences end. What is left
    after the last full one makes sequences whose lengths are powers of two, which need no padding."""
    full = pool // size * size
    ends = list(accumulate((1 << b for b in reversed(range(size.bit_length())) if (pool - full) >> b & 1), initial=full))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, offsets = encode_words(load_encoder(model.value), batch.column("text"), end_id)
            data, rows = memoryview(ids.astype("<u4")), []
            for r, offset in zip(batch.drop_columns("text").to_pylist(), offsets.tolist()):
                at, end = r["place"], r["place"] + r["length"]
                while at < end:
                    tail = bisect_right(ends, at) - 1
                    begin, until, number = (at // size * size, at // size * size + size, at // size) if at < full else (ends[tail], ends[tail + 1], full // size + tail)
                    until, start = min(until, end), r["start"] + at - r["place"]
                    own = data[offset + start:offset + start + until - at]
                    rows.append((r["doc_id"], start, until - at, zlib.crc32(own), r["doc_tokens"], sequences + number, at - begin))
                    at = until
            yield _columns(rows, PLACED)
    return run


def pack_by_patterns(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1, width: int = 8, pool_price: float = 0.01) -> DataFrame:
    """Place all token ids of the documents in sequences of at most `size` (a power of two) ids:
    doc_id, start, length, ids_crc32, doc_tokens, sequence_id (from 0), offset.

    Documents of more than `size` ids are cut at its multiples; others stay whole, but for the few in
    the pool. `pool_price` is the share of padding that is accepted before whole documents go there;
    `width` is the number of lengths in a class, each piece wasting half of it on average. A null or
    empty text is one id, the end. Every row is packed, also one that repeats a doc_id or lacks one.
    Other columns may have any names. An empty table gives an empty result."""
    # The number of a piece must be the same whenever it is read: it is written with the piece.
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(tokenizer_text(tokenizer_file))
    docs = texts(docs).withColumn("version", F.xxhash64("text"))
    pieces = written(_token_pieces(docs, model, size, end_id).withColumn("piece_id", F.monotonically_increasing_id()), JOB)
    # Ranks are counted within the task that wrote a piece, then shifted by what came before it.
    kind = F.when(F.col("length") == size, size // width + 1).otherwise(F.ceil(F.col("length") / width)).cast("int")
    ranked = pieces.select("*", F.shiftright("piece_id", 33).alias("task"), kind.alias("class"))
    counts = written(ranked.groupBy("class", "length", "task").agg(F.count("*").alias("n")), JOB)
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `size` rows
    places, sequences, pool = plan_sequences(histogram, size, width, pool_price)
    before = F.sum("n").over(Window.partitionBy("class").orderBy("length", "task")) - F.col("n")
    counted = counts.select("length", "task", before.alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "task").orderBy("piece_id")) - 1
    ranked = ranked.withColumn("own", own).join(counted, ["length", "task"]).withColumn("rank", F.col("own") + F.col("before"))
    placed = written(ranked.join(F.broadcast(spark.createDataFrame(places, PLACE)), "class").where("rank >= first AND rank < last").select(
        *(f.split()[0] for f in PIECE.split(", ")), "version", "piece_id", (F.col("sequence") + F.expr("(rank - first) DIV copies")).alias("sequence_id"),
        (F.col("place") + (F.col("rank") - F.col("first")) * F.col("length")).alias("place")), JOB)
    within = Window.partitionBy("sequence_id").orderBy("piece_id")
    whole = placed.where("sequence_id IS NOT NULL").withColumn("offset", F.sum("length").over(within) - F.col("length"))
    # A pooled piece is cut anew from its document's text, of which any equal row will do.
    pooled = written(placed.where("sequence_id IS NULL").drop("sequence_id"), JOB)
    same = docs.doc_id.eqNullSafe(F.col("own_id")) & (docs.version == F.col("own_version"))
    keys = pooled.select(F.col("doc_id").alias("own_id"), F.col("version").alias("own_version")).distinct()
    sources = docs.join(keys, same, "left_semi").dropDuplicates(["doc_id", "version"]).select(F.col("doc_id").alias("own_id"), F.col("version").alias("own_version"), "text")
    same = pooled.doc_id.eqNullSafe(F.col("own_id")) & (pooled.version == F.col("own_version"))
    parts = pooled.join(sources, same).drop("own_id", "own_version").mapInArrow(_cut_pool(model, size, end_id, sequences, pool), PLACED)
    return whole.select(*parts.columns).unionByName(parts)
