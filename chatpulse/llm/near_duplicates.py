"""Groups of near-duplicate documents by MinHash bands and sequential Bayesian verification.

Texts with equal shingle sets are one class. Classes that agree in a band of their MinHash
signatures share a bucket. Each is first compared with the bucket's smallest class; what this
leaves unconnected is then compared across the bucket. A comparison reads the signatures part by
part and stops once the posterior probability that the pair is similar enough falls below the
chosen miss probability; what survives is confirmed on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.components import connected_components
from chatpulse.llm.corpus import map_arrow, texts, written
from chatpulse.llm.shingles import mix, shingle_sets

#: Bands of 4 hashes of 16 bits; a band is kept as one 64-bit number. Two sets of similarity 0.8
#: share no band in 3 of a million cases.
BANDS, ROWS = 24, 4
#: Hashes that are compared before each decision.
STEP = 24
JOB = "near_duplicates"


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BANDS numbers for each set; zeros for an empty one."""
    random = np.random.default_rng(11)
    factors, offsets = random.integers(0, 2**32, (2, BANDS * ROWS), dtype=np.uint32)
    sizes = np.array([len(s) for s in sets], np.int64)
    full = np.flatnonzero(sizes)
    found = np.zeros((len(sets), BANDS * ROWS), np.uint16)
    if len(full):
        shingles = (mix(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
        starts = (np.cumsum(sizes) - sizes)[full]
        for i, (a, b) in enumerate(zip(factors | np.uint32(1), offsets)):
            found[full, i] = np.minimum.reduceat(shingles * a + b, starts).astype(np.uint16)  # the low bits: the high ones are near 0
    return found.view(np.int64)


def least_matches(similarity: float, miss: float) -> np.ndarray:
    """For n compared hashes, the fewest matches with which a pair stays in: below, the posterior
    probability (uniform prior) of `similarity` or more is under `miss`."""
    grid = (np.arange(4000) + 0.5) / 4000
    least = np.zeros(BANDS * ROWS + 1, np.int64)
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[grid >= similarity].sum() >= miss * density.sum():
                least[n] = m
                break
    return least


def possible(a: np.ndarray, b: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which rows of two signature tables (16-bit hashes) may be similar enough."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        matches = matches + (a[alive, n - STEP:n] == b[alive, n - STEP:n]).sum(axis=1)
        stay = matches >= least[n]
        alive, matches = alive[stay], matches[stay]
    return alive


def _hashes(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), BANDS).view(np.uint16)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """The pairs (a, b) of classes whose shingle sets are similar enough."""
    least = least_matches(percent / 100, miss)
    side = lambda table, column, name: table.select(F.col("class").alias(name), F.col(column).alias(f"{column}_{name}"))

    def prune(batch: pa.RecordBatch) -> pa.RecordBatch:
        stay = possible(_hashes(batch.column("signature_a")), _hashes(batch.column("signature_b")), least)
        return batch.select(["a", "b"]).take(pa.array(stay))

    def confirm(batch: pa.RecordBatch) -> pa.RecordBatch:
        stay = [i for i, (a, b) in enumerate(zip(batch.column("shingles_a"), batch.column("shingles_b")))
                if _similar(a.values.to_numpy(), b.values.to_numpy(), percent)]
        return batch.select(["a", "b"]).take(pa.array(stay, pa.int64()))

    signed = pairs.join(side(classes, "signature", "a"), "a").join(side(classes, "signature", "b"), "b")
    left = map_arrow(signed.select("a", "b", "signature_a", "signature_b"), prune, "a long, b long")
    full = left.join(side(sets, "shingles", "a"), "a").join(side(sets, "shingles", "b"), "b")
    return map_arrow(full.select("a", "b", "shingles_a", "shingles_b"), confirm, "a long, b long")


def _across(percent: int, least: np.ndarray):
    """Links between components of one bucket, of which a group has two parts: `guest` marks classes
    of the first that are outside the bucket's largest component, `host` all classes of the second."""
    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        band, rows = key[0].as_py(), rows.combine_chunks()
        name, component = rows.column("class").to_pylist(), rows.column("component").to_numpy()
        shingles, hashes = rows.column("shingles").chunk(0), _hashes(rows.column("signature").chunk(0))
        hosts = np.flatnonzero(rows.column("host").to_numpy())
        earlier = hashes.reshape(len(rows), BANDS, ROWS)[:, :band]
        root, links = {c: c for c in component.tolist()}, []
        guest = rows.column("guest").to_numpy()
        for i in np.flatnonzero(guest):
            # Pairs that share an earlier band meet in that band's bucket; two guests of one part meet once.
            other = hosts[(component[hosts] != component[i]) & (~guest[hosts] | (hosts > i)) & ~(earlier[hosts] == earlier[i]).all(axis=2).any(axis=1)]
            for j in other[possible(hashes[other], np.broadcast_to(hashes[i], (len(other), BANDS * ROWS)), least)]:
                a, b = _root(root, component[i]), _root(root, component[j])
                if a != b and _similar(shingles[int(i)].values.to_numpy(), shingles[int(j)].values.to_numpy(), percent):
                    root[max(a, b)] = min(a, b)
                    links.append((name[i], name[j]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return run


def _root(root: dict[int, int], x: int) -> int:
    while root[x] != x:
        x = root[x]
    return x


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, miss: float = 1e-6,
                          part_shingles: int = 1_000_000) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id that can be reached), kept (is it this one).

    Documents are linked if their sets of `shingle_words`-word shingles (A-Z in lower case, words
    between ASCII white space) have a Jaccard similarity of at least `percent` / 100. A text with
    fewer words is one shingle; a null or empty text has none and is linked with nothing, like a
    row without a doc_id. Each row is judged by its own text. An empty table gives an empty result.
    Large buckets are compared in parts of about `part_shingles` shingles, two or three at a time."""
    docs = texts(docs)

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column("text"), shingle_words)
        digests = [[int(s.sum(dtype=np.uint64).astype(np.int64)), int(np.bitwise_xor.reduce(mix(s)).astype(np.int64))] if len(s) else [0, 0] for s in sets]
        flat = _signatures(sets).ravel()
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([d[0] for d in digests], pa.int64()),
            pa.array([d[1] for d in digests], pa.int64()), pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(flat))],
            names=["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    signed = written(map_arrow(docs, sign, "doc_id long, n_shingles long, set_a long, set_b long, signature array<long>"), JOB)
    same = ["n_shingles", "set_a", "set_b"]
    classes = written(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same, "signature").agg(F.min("doc_id").alias("class")), JOB)

    # Buckets with two or more classes, by the place and the content of a band.
    bands = classes.select("class", "n_shingles", F.posexplode("signature").alias("band", "content"))
    bucket = ["band", "content"]
    shared = bands.groupBy(*bucket).agg(F.min("class").alias("first"), F.max("class").alias("last")).where("first < last").drop("last")
    members = written(bands.join(shared, bucket), JOB)

    def collect(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), shingle_words)]
        return pa.RecordBatch.from_arrays([batch.column("class"), pa.array(sets, pa.list_(pa.int64()))], names=["class", "shingles"])

    wanted = docs.join(members.select(F.col("class").alias("doc_id")).distinct(), "doc_id").select(F.col("doc_id").alias("class"), "text")
    sets = written(map_arrow(wanted, collect, "class long, shingles array<long>"), JOB)

    pairs = members.where("class != first").select(F.col("first").alias("a"), F.col("class").alias("b")).distinct()
    links = written(_confirmed(pairs, classes, sets, percent, miss), JOB)
    components = connected_components(links)

    # Buckets that still hold several components.
    placed = members.join(components, members["class"] == components["node"], "left").select(
        *bucket, "class", "n_shingles", F.coalesce("component", "class").alias("component"))
    sizes = placed.groupBy(*bucket, "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    mixed = (sizes.groupBy(*bucket).agg(F.max(F.struct("n", "component", "shingles")).alias("largest"), F.count("*").alias("n"), F.sum("shingles").alias("shingles"))
             .where("n > 1").select(*bucket, F.col("largest.component").alias("largest"),
                                    (1 + (F.col("shingles") - F.col("largest.shingles")) / part_shingles).cast("int").alias("guest_parts"),
                                    (1 + F.col("largest.shingles") / part_shingles).cast("int").alias("other_parts")))
    # Guests (classes outside the largest component) have the first parts, the others the last guest
    # part and those after it. Each part of guests meets itself and every later part once.
    deal = lambda parts: F.pmod(F.xxhash64("class"), parts).cast("int")
    outside = F.col("component") != F.col("largest")
    rows = placed.join(mixed, bucket).select(
        *bucket, "class", "component", "guest_parts", "other_parts", outside.alias("outside"),
        F.when(outside, deal("guest_parts")).otherwise(F.col("guest_parts") - 1 + deal("other_parts")).alias("own"))
    group = lambda first, second: F.struct(first.alias("first"), second.alias("second"))
    earlier = F.transform(F.sequence(F.lit(0), F.least("own", F.col("guest_parts") - 1)), lambda first: group(first, F.col("own")))
    later = F.transform(F.sequence("own", F.col("guest_parts") + F.col("other_parts") - 2), lambda second: group(F.col("own"), second))
    rows = rows.withColumn("group", F.explode(F.when(F.col("outside"), F.array_union(earlier, later)).otherwise(earlier))).select(
        *bucket, "class", "component", "group.first", "group.second",
        (F.col("outside") & (F.col("group.first") == F.col("own"))).alias("guest"), (F.col("group.second") == F.col("own")).alias("host"))
    rows = rows.join(classes.select("class", "signature"), "class").join(sets, "class")
    more = rows.groupBy(*bucket, "first", "second").applyInArrow(_across(percent, least_matches(percent / 100, miss)), "a long, b long")
    components = connected_components(links.unionByName(more))

    groups = classes.join(components, classes["class"] == components["node"], "left").select(*same, F.coalesce("component", "class").alias("component"))
    found = signed.drop("signature").join(groups, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
