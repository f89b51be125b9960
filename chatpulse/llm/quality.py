"""Text quality by compression.

Two zstandard dictionaries are built, from texts labelled good and from texts labelled bad. A text
of a kind compresses better with that kind's dictionary: the normalised difference of the two
compressed sizes, with the compressed share itself (endless repetition compresses far too well),
is calibrated by a logistic regression into the probability that a text is good.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.corpus import map_arrow, texts

LEVEL = 1


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries for good and bad texts, and the calibration's weights (the last one is constant)."""
    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    block_bytes: int


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    trained = zstandard.ZstdCompressionDict(dictionary)
    trained.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=trained, write_content_size=False, write_dict_id=False, write_checksum=False)


def _blocks(text: bytes, size: int) -> list[bytes]:
    """The whole text in blocks: within each, the dictionary matters more than what came before."""
    return [text[i:i + size] for i in range(0, len(text), size)] or [b""]


def features(text: str, good: bytes, bad: bytes, block_bytes: int) -> tuple[float, ...]:
    """The size difference as a share of the sizes, the compressed share of the text, a constant."""
    data = text.encode()
    if not good:
        return 0.0, 0.0, 1.0
    blocks = _blocks(data, block_bytes)
    with_good = sum(len(_compressor(good).compress(b)) for b in blocks)
    with_bad = sum(len(_compressor(bad).compress(b)) for b in blocks)
    share = min(with_good, with_bad) / max(len(data), 1)
    return 10 * (with_bad - with_good) / (with_bad + with_good), 10 * min(share, 0.3), 1.0


def _lowest(rows: DataFrame, order: list[str], salt: str, limit: int) -> DataFrame:
    """At most `limit` rows of each label, those of the lowest hash of the columns in `order`."""
    picked = [rows.where(F.col("label") == label).orderBy(F.xxhash64(*order, F.lit(salt)), *order).limit(limit) for label in (0, 1)]
    return picked[0].unionByName(picked[1])


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample_rows: int = 3000,
                dictionary_bytes: int = 112_640, block_bytes: int = 1024) -> QualityModel:
    """Learn from the documents that `labels` (doc_id, 0/1 label) marks; other labels are ignored.

    The model sees a bounded sample: of each label at most `sample_rows` documents, half of them
    for the dictionaries and half for the calibration. The dictionaries are trained on at most
    `sample_rows` blocks of `block_bytes` of each label, the calibration sees as many longer parts,
    all taken from anywhere in the documents. With fewer than 8 of either label there is nothing
    to learn and every text scores 0.5."""
    marked = (labels.select(F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label"))
              .where("label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label")))
    known = texts(docs).join(F.broadcast(_lowest(marked, ["doc_id"], "documents", sample_rows)), "doc_id")
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 0

    def cut(part: Column, width: int) -> list:
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = [(i, n, label, block.decode("utf-8", "ignore"))
                    for i, label, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "label", "text")))
                    for n, block in enumerate(_blocks(text.encode(), width))]
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                (pa.int64(), pa.int32(), pa.int32(), pa.string()))], names=["doc_id", "nr", "label", "text"])
        blocks = map_arrow(known.where(part).select("doc_id", "label", "text"), run, "doc_id long, nr int, label int, text string")
        return _lowest(blocks, ["doc_id", "nr"], "blocks", sample_rows).select("label", "text").collect()

    blocks = cut(half, block_bytes)
    held = cut(~half, 16 * block_bytes)
    if min(sum(r.label == label for r in rows) for rows in (blocks, held) for label in (0, 1)) < 8:
        return QualityModel(b"", b"", (0.0, 0.0, 0.0), block_bytes)
    bad, good = (_dictionary([r.text.encode() for r in blocks if r.label == label], dictionary_bytes) for label in (0, 1))
    x = np.array([features(r.text, good, bad, block_bytes) for r in held])
    return QualityModel(good, bad, tuple(_logistic(x, np.array([r.label for r in held], float))), block_bytes)


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary or, where the samples are too few to train one, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton's method, both labels weighing the same."""
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (y - p)) - ridge * w
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), gradient)
    return w


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: likelier good) for every whole text.

    Only the text matters. A null text counts as empty and gets an empty text's score; repeated
    rows get equal scores; an empty table gives an empty result."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_arrow(texts(docs), lambda batch: pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(_scores(batch.column("text"), shared.value))], names=["doc_id", "score"]), "doc_id long, score double")


def where_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose text scores at least `least`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_arrow(docs, lambda batch: batch.filter(pa.array(_scores(batch.column("text"), shared.value) >= least)), docs.schema)


def _scores(column: pa.Array, model: QualityModel) -> np.ndarray:
    x = np.array([features(t or "", model.good, model.bad, model.block_bytes) for t in column.to_pylist()]).reshape(-1, 3)
    return 1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30)))
