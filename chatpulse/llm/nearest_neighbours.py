"""Approximate nearest neighbours by cosine, with a forest of random-projection trees.

Each tree halves space again and again at the median of a random direction. Per query, one
priority queue over all trees yields the leaves in the order of their distance from the query, and
the rows in these leaves are ranked by their exact cosine. How many leaves a query visits is
measured, not guessed: as many as it takes to reach the wanted recall on a sample.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chatpulse.llm.corpus import map_arrow, written
from chatpulse.llm.vectors import matrix

#: Pairs of vectors that are multiplied at once.
PAIRS = 100_000


@dataclass
class Forest:
    """Complete binary trees of one depth: the children of node i are 2i + 1 and 2i + 2."""
    directions: np.ndarray  # tree, node, component
    medians: np.ndarray  # tree, node
    depth: int
    visits: int = 1

    def cells(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point in each tree, numbered over all trees."""
        found = []
        for tree, (directions, medians) in enumerate(zip(self.directions, self.medians)):
            node = np.zeros(len(points), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + ((points * directions[node]).sum(axis=1) >= medians[node])
            found.append(node - (2**self.depth - 1) + (tree << self.depth))
        return np.stack(found, axis=1)

    def nearest_cells(self, point: np.ndarray, visits: int) -> list[int]:
        """The first `visits` leaves of all trees, nearest first. A leaf's distance is the sum of
        the squared distances to the planes that part it from the point."""
        margins = np.einsum("tnd,d->tn", self.directions, point) - self.medians
        sides, steps = (margins >= 0).astype(int).tolist(), (margins**2).tolist()
        inner, found = 2**self.depth - 1, []
        queue = [(0.0, tree, 0) for tree in range(len(sides))]
        while queue and len(found) < visits:
            distance, tree, node = heapq.heappop(queue)
            while node < inner:
                near = 2 * node + 1 + sides[tree][node]
                heapq.heappush(queue, (distance + steps[tree][node], tree, 4 * node + 3 - near))
                node = near
            found.append(node - inner + (tree << self.depth))
        return found


def _unit(points: np.ndarray) -> np.ndarray:
    points = points / np.abs(points).max(axis=1, keepdims=True)  # squares of large numbers would overflow
    return points / np.sqrt((points * points).sum(axis=1, keepdims=True))


def fit_forest(sample: np.ndarray, trees: int, leaf_rows: int, recall: float, k: int, seed: int = 7) -> Forest:
    """Grow the trees on unit vectors and choose the number of visits by brute force among them."""
    random = np.random.default_rng(seed)
    depth = max(0, int(np.log2(max(len(sample), 1) / leaf_rows)))
    dim = sample.shape[1]
    directions, medians = np.zeros((trees, 2**depth - 1, dim)), np.zeros((trees, 2**depth - 1))
    for tree in range(trees):
        node = np.zeros(len(sample), np.int64)
        for at in range(2**depth - 1):
            direction, up = random.standard_normal(dim), at
            while up:  # at a right angle to the planes above, as far as the dimensions go
                up = (up - 1) // 2
                direction -= directions[tree, up] * (direction @ directions[tree, up])
            norm = np.sqrt(direction @ direction)
            direction = direction / norm if norm > 1e-6 else _unit(random.standard_normal((1, dim)))[0]
            rows = np.flatnonzero(node == at)
            along = sample[rows] @ direction
            directions[tree, at], medians[tree, at] = direction, np.median(along) if len(rows) else 0.0
            node[rows] = 2 * at + 1 + (along >= medians[tree, at])
    forest = Forest(directions, medians, depth)
    asked = random.choice(len(sample), min(len(sample), 100), replace=False)
    cosines = sample[asked] @ sample.T
    cosines[np.arange(len(asked)), asked] = -2
    best = np.argsort(-cosines, axis=1)[:, :k]
    cells, first = forest.cells(sample), []
    for row, nearest in zip(asked, best):
        place = np.empty(trees << depth, np.int64)
        place[forest.nearest_cells(sample[row], trees << depth)] = np.arange(trees << depth)
        first.append(place[cells[nearest]].min(axis=1))
    forest.visits = int(np.quantile(np.concatenate(first), recall)) + 1
    return forest


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, so that a pair has the same score in whichever leaf it meets."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def _best_in_cell(k: int):
    def run(_, queries: pa.Table, rows: pa.Table) -> pa.Table:
        """The k best rows of one leaf for each query that visits it, with their exact cosines."""
        ids, found = rows.column("ids").combine_chunks(), []
        if len(rows) and len(queries):
            points, first = matrix(rows.column("vector").combine_chunks()), pc.list_element(ids, 0).to_numpy()
            for part in queries.to_batches(max_chunksize=1024):
                asked = matrix(part.column("vector"))
                rough = _unit(asked) @ _unit(points).T
                least = np.partition(rough, -k, axis=1)[:, -k] if len(points) > k else np.full(len(asked), -2.0)
                # All that may be among the k best, equal ones included, is ordered by its exact score.
                query, row = np.nonzero(rough >= least[:, None] - 1e-9)
                score = np.concatenate([_cosines(asked[query[at:at + PAIRS]], points[row[at:at + PAIRS]]) for at in range(0, len(query), PAIRS)])
                order = np.lexsort((first[row], -score, query))
                order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
                found.append(pa.table({"asked": part.column("asked").take(pa.array(query[order])), "ids": ids.take(pa.array(row[order])), "score": score[order]}))
        return pa.concat_tables(found) if found else pa.table({"asked": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})
    return run


def nearest_neighbours(candidates: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.95, trees: int = 8,
                       sample_rows: int = 16_384, leaf_rows: int = 64) -> DataFrame:
    """The k nearest rows found for each query: query_id, rank (from 1), vec_id, score (the cosine).

    Both inputs have vec_id and vector (finite doubles, all of one length); zero vectors, which
    have no direction, take no part. The trees are fitted on at most `sample_rows` distinct
    vectors, those of the lowest hash; every row is indexed. Equal vectors are indexed as one, with
    their k + 1 smallest ids, as more of them can't be among the k nearest. A query never meets the
    row of its own id; ties go to the smaller vec_id. Empty inputs give an empty result."""
    spark = candidates.sparkSession
    candidates, queries = (df.select("vec_id", "vector").where(F.exists("vector", lambda x: x != 0)) for df in (candidates, queries))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    points = written(candidates.distinct().withColumn("nr", F.row_number().over(copies)).where(F.col("nr") <= k + 1)
                     .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "nearest_neighbours")
    asked = written(queries.groupBy("vector").agg(F.min("vec_id").alias("asked")), "nearest_neighbours")

    sample = points.orderBy(F.xxhash64("vector"), "vector").limit(sample_rows).select("vector").toArrow().column("vector").combine_chunks()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fitted = fit_forest(_unit(matrix(sample)), trees, leaf_rows, recall, k)
    forest = spark.sparkContext.broadcast(fitted)

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        cells = forest.value.cells(_unit(matrix(batch.column("vector"))))
        return batch.append_column("cells", pa.array(list(cells), pa.list_(pa.int64())))

    def visit(batch: pa.RecordBatch) -> pa.RecordBatch:
        f = forest.value
        cells = [f.nearest_cells(point, f.visits) for point in _unit(matrix(batch.column("vector")))]
        return batch.append_column("cells", pa.array(cells, pa.list_(pa.int64())))

    # Leaves and visits are dealt in parts of some thousand rows, each pair of parts meeting once.
    rows, visitors = points.count(), asked.count()
    row_parts = 1 + (rows >> fitted.depth) // 8192
    visitor_parts = 1 + (visitors * fitted.visits // (trees << fitted.depth)) // 8192
    part = lambda n, *by: F.pmod(F.xxhash64(*by), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    indexed = (map_arrow(points, place, "vector array<double>, ids array<long>, cells array<long>")
               .select("vector", "ids", F.explode("cells").alias("cell"), part(row_parts, "ids").alias("row_part"))
               .select("*", every(visitor_parts).alias("visitor_part")))
    visiting = (map_arrow(asked, visit, "vector array<double>, asked long, cells array<long>")
                .select("vector", "asked", F.explode("cells").alias("cell"), part(visitor_parts, "asked").alias("visitor_part"))
                .select("*", every(row_parts).alias("row_part")))
    keys = ("cell", "row_part", "visitor_part")
    met = visiting.groupBy(*keys).cogroup(indexed.groupBy(*keys)).applyInArrow(_best_in_cell(k + 1), "asked long, ids array<long>, score double")
    order = Window.partitionBy("asked").orderBy(F.desc("score"), "ids")
    nearest = met.distinct().withColumn("nr", F.row_number().over(order)).where(F.col("nr") <= k + 1)

    named = queries.select("vector", F.col("vec_id").alias("query_id")).join(asked, "vector").select("query_id", "asked")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (named.join(nearest, "asked").select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
