"""Packing documents into training sequences of a fixed length with a grouping genetic algorithm.

A solution is a set of bins. Crossover takes the fullest bins of one parent whole into the other,
drops the other's bins that hold any of the same pieces and packs what these displaced: first in exchange
for shorter pieces of the bins that stayed, then by best fit.
The corpus is dealt into shards of some thousand pieces. Each shard is worked on by several
islands, which exchange their best solutions between epochs. The bins that a shard could not fill
are opened again and packed together with those of the other shards, as long as this saves bins.
"""

from __future__ import annotations

import bisect
import heapq
import zlib
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chatpulse.llm.corpus import small_batches, texts, written
from chatpulse.llm.tokens import encode_words, load_encoder, tokenizer_text

Bins = list[list[int]]


def best_fit(lengths: list[int], pieces: list[int], bins: Bins, size: int) -> Bins:
    """Put each piece, in the given order, into the fullest bin that has room, else into a new one."""
    room: dict[int, list[int]] = {}  # free places: the bins that have just so many
    free = 0  # the same free places as bits
    bins = [list(b) for b in bins]
    for i, b in enumerate(bins):
        left = size - sum(lengths[p] for p in b)
        room.setdefault(left, []).append(i)
        free |= 1 << left
    for piece in pieces:
        need = lengths[piece]
        fitting = free >> need
        if fitting:
            left = need + (fitting & -fitting).bit_length() - 1
            i = room[left].pop()
            if not room[left]:
                free &= ~(1 << left)
        else:
            left, i = size, len(bins)
            bins.append([])
        bins[i].append(piece)
        room.setdefault(left - need, []).append(i)
        free |= 1 << (left - need)
    return bins


def fitness(lengths: list[int], bins: Bins, size: int) -> tuple[int, float]:
    """Lower is better: fewer bins, then fuller full ones, which leaves room in one place."""
    return len(bins), -sum((sum(lengths[p] for p in b) / size) ** 2 for b in bins)


def exchange(lengths: list[int], bins: Bins, displaced: list[int], size: int) -> tuple[Bins, list[int]]:
    """Give each bin with room a displaced piece for one or two of its own longest that are shorter, so
    that it gets as full as one such exchange can make it. Also returns the pieces that are now displaced."""
    loose = sorted((lengths[p], p) for p in displaced)
    changed = []
    for b in bins:
        room, gain = size - sum(lengths[p] for p in b), 0
        own = heapq.nlargest(8, b, key=lambda p: lengths[p]) if room and loose else []  # a bin may hold thousands of tiny pieces
        for out in chain(combinations(own, 1), combinations(own, 2)):
            gone = sum(lengths[p] for p in out)
            at = bisect.bisect_right(loose, gone + room, key=lambda piece: piece[0]) - 1
            if at >= 0 and loose[at][0] - gone > gain:
                gain, best, taken = loose[at][0] - gone, out, at
        if gain:
            b = [p for p in b if p not in best] + [loose.pop(taken)[1]]
            for p in best:
                bisect.insort(loose, (lengths[p], p))
        changed.append(b)
    return changed, [p for _, p in loose]


def cross(lengths: list[int], giver: Bins, taker: Bins, size: int, random: np.random.Generator) -> Bins:
    """The taker with some of the giver's well-filled bins."""
    fill = sorted(giver, key=lambda b: -sum(lengths[p] for p in b))
    given = [fill[i] for i in np.flatnonzero(random.random(len(fill) // 2 + 1) < 0.5)]
    moved = {p for b in given for p in b}
    kept, displaced = [], []
    for b in taker:
        if moved.isdisjoint(b):
            kept.append(b)
        else:
            displaced.extend(p for p in b if p not in moved)
    kept, displaced = exchange(lengths, kept, displaced, size)
    return best_fit(lengths, sorted(displaced, key=lambda p: -lengths[p]), given + kept, size)


def fewest_bins(lengths: list[int], size: int) -> int:
    """A number of bins that no packing can go below. For any length up to half a bin, pieces of at
    least this length fill only the room that longer ones leave them, or further bins."""
    ordered = np.sort(np.asarray(lengths, np.int64))
    total, half = np.append(0, np.cumsum(ordered)), np.searchsorted(ordered, size // 2, "right")
    least = np.append(0, np.unique(ordered[:half]))
    alone = np.searchsorted(ordered, size - least, "right")  # from here on, nothing of the length fits beside
    room = (alone - half) * size - (total[alone] - total[half])
    short = total[half] - total[np.searchsorted(ordered, least)]
    return int((len(ordered) - half + np.maximum(0, -((room - short) // size))).max())


def evolve(lengths: list[int], population: list[Bins], size: int, generations: int, random: np.random.Generator) -> list[Bins]:
    """Let a population improve, best first; ends early once no packing could use fewer bins."""
    least = fewest_bins(lengths, size)
    ranked = sorted(population, key=lambda b: fitness(lengths, b, size))
    for _ in range(generations):
        if len(ranked[0]) <= least:
            break
        children = []
        for _ in range(len(population)):
            giver, taker = random.permutation(max(len(ranked), 2))[:2] % len(ranked)  # two parents, where there are two
            children.append(cross(lengths, ranked[giver], ranked[taker], size, random))
        ranked = sorted(ranked + children, key=lambda b: fitness(lengths, b, size))[:len(population)]
    return ranked


def _first_population(lengths: list[int], size: int, people: int, random: np.random.Generator) -> list[Bins]:
    """Best fit with falling lengths, and variants of it with slightly shuffled orders."""
    falling = np.array(lengths, float)
    orders = [np.argsort(-falling * (1 + 0.1 * i * random.random(len(lengths))), kind="stable").tolist() for i in range(people)]
    return [best_fit(lengths, order, [], size) for order in orders]


def _island(size: int, generations: int, people: int, epoch: int):
    """One epoch of one island. Each piece's row has the bins it had in the elite solutions that
    arrived; the same rows leave with `solution`, the island's best."""
    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("piece_id", "ascending")])
        lengths = rows.column("length").to_pylist()
        random = np.random.default_rng([epoch, key[0].as_py(), key[1].as_py()])
        population = []
        for place in range(len(rows.column("elites")[0])):
            bins: dict[int, list[int]] = {}
            for piece, solution in enumerate(rows.column("elites").to_pylist()):
                bins.setdefault(solution[place], []).append(piece)
            population.append(list(bins.values()))
        fresh = _first_population(lengths, size, max(people - len(population), 0), random)
        best = evolve(lengths, population + fresh, size, generations, random)[0]
        found = np.empty(len(lengths), np.int64)
        for i, b in enumerate(best):
            found[b] = i
        return rows.select(["shard", "island", "piece_id", "length"]).append_column("solution", pa.array(found))
    return run


def _packed(pieces: DataFrame, level: int, size: int, shard_pieces: int, islands: int, epochs: int, generations: int, people: int) -> DataFrame:
    """shard, piece_id, length and bin (within the shard) of pieces (piece_id, length), best island's
    solution. Each level deals the pieces anew."""
    shards = 1 + pieces.count() // shard_pieces
    rows = pieces.select("piece_id", "length", F.pmod(F.xxhash64("piece_id", F.lit(level)), F.lit(shards)).alias("shard"),
                         F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), F.expr("cast(array() as array<long>)").alias("elites"))
    for epoch in range(epochs):
        solved = written(rows.groupBy("shard", "island").applyInArrow(
            _island(size, generations, people, epoch), "shard long, island int, piece_id long, length int, solution long"), "packing")
        if epoch + 1 < epochs:  # every island gets the best solutions of all islands of its shard
            elites = solved.groupBy("shard", "piece_id", "length").agg(F.sort_array(F.collect_list(F.struct("island", "solution"))).alias("all"))
            rows = elites.select("piece_id", "length", "shard", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                                 F.col("all.solution").alias("elites"))
    best = (solved.groupBy("shard", "island").agg(F.count_distinct("solution").alias("n")).groupBy("shard")
            .agg(F.min(F.struct("n", "island")).getField("island").alias("island")))
    return solved.join(best, ["shard", "island"]).select("shard", "piece_id", "length", F.col("solution").alias("bin"))


def sequence_number(level: str, shard: str, place: str) -> Column:
    """One number for a level (below 2**12), a shard (below 2**34) and a bin's place in it (below 2**17),
    so that no two sequences share it."""
    return F.shiftleft(F.shiftleft(F.col(level).cast("long"), 34) + F.col(shard), 17) + F.col(place)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """doc_id, piece (from 0), start, length, ids_crc32 of every document's ids, closed by `end_id`
    and cut only where they exceed `size`."""
    docs = texts(docs)
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer_file))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, offsets = encode_words(load_encoder(model.value), batch.column("text"), end_id)
            data, rows = memoryview(ids.astype("<u4")), []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), offsets.tolist(), offsets[1:].tolist()):
                rows.extend((doc_id, n, at - a, min(size, b - at), zlib.crc32(data[at:min(at + size, b)])) for n, at in enumerate(range(a, b, size)))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))], names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 4096, end_id: int = 1, shard_pieces: int = 8192,
                   islands: int = 2, epochs: int = 2, generations: int = 6, people: int = 4) -> DataFrame:
    """tokenized_pieces with sequence_id and offset: which sequence of at most `size` ids a piece is
    in, and where, without gaps.

    A null or empty text is a piece of one id, the end. Every row is packed, also one that repeats a
    doc_id or lacks one. An empty table gives an empty result."""
    # The number of a piece must be the same whenever it is read: it is written with the piece.
    pieces = written(tokenized_pieces(docs, tokenizer_file, size, end_id).withColumn("piece_id", F.monotonically_increasing_id()), "packing")
    left, placed, level, opened = pieces.select("piece_id", F.col("length").cast("int").alias("length")), [], 0, None
    while True:
        packed = written(_packed(left.select("piece_id", "length"), level, size, shard_pieces, islands, epochs, generations, people), "packing")
        packed = packed.withColumn("level", F.lit(level))
        bins = packed.groupBy("shard", "bin").agg(F.sum("length").alias("filled"), F.min("length").alias("shortest"))
        # A full corpus leaves few bins with much room; they are packed anew across shards.
        roomy = F.col("filled") < 0.98 * size
        found = bins.agg(F.count_distinct("shard").alias("shards"), F.count("*").alias("bins"), F.min(F.when(roomy, F.col("shortest"))).alias("shortest")).first()
        if opened is not None and found.bins >= opened:
            placed.append(left)  # nothing saved: the opened bins stay as they were
            break
        if found.shards <= 1 or found.shortest is None:
            placed.append(packed)
            break
        # A piece that has no room beside it even for the shortest one is alone in every packing.
        alone = (F.col("filled") == F.col("shortest")) & (F.col("filled") + found.shortest > size)
        loose = bins.where(roomy & ~alone)
        opened = loose.count()
        placed.append(packed.join(loose, ["shard", "bin"], "left_anti"))
        if not opened:
            break
        left, level = packed.join(loose.select("shard", "bin"), ["shard", "bin"], "left_semi"), level + 1
    sequences = placed[0]
    for more in placed[1:]:
        sequences = sequences.unionByName(more)
    within = Window.partitionBy("sequence_id").orderBy("piece_id")
    sequences = (sequences.select("piece_id", "length", sequence_number("level", "shard", "bin").alias("sequence_id"))
                 .withColumn("offset", F.sum("length").over(within) - F.col("length")))
    return pieces.join(sequences.drop("length"), "piece_id").drop("piece_id")
