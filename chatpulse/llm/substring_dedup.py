"""Removal of passages that an earlier document already has, found by difference-cover anchors.

Short word windows are hashed only where a word's place modulo PERIOD lies in COVER. Every
distance modulo PERIOD is a difference of two numbers in COVER, so two copies of a passage of
`window` words share an anchor at the same place in the passage, wherever the copies stand. Only
around anchors that several documents share are whole windows compared.

Both comparisons work alike. Each task sends a hash once, with the smallest document it has it
from, to the slot the hash belongs to; the slots answer to the slots of the documents. A passage
in a third of all documents thus reaches its slot in one entry for each task, not for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.corpus import small_batches, texts
from chatpulse.llm.shingles import window_hashes, word_hashes

PERIOD, COVER = 7, (0, 1, 3)
#: Text bytes that a slot holds on average.
SLOT_BYTES = 12 << 20
ID_PRIME = 2**31 - 1
MESSAGES = "slot int, answer boolean, hashes binary, doc_ids binary"


def _slot_of(doc_id, slots: int):
    """The slot of a document; dealt() does the same arithmetic on columns. The remainder by a prime
    depends on all bits of an id, so ids that share their low bits spread too."""
    return doc_id % ID_PRIME * 40503 // 256 % slots


def dealt(docs: DataFrame, slots: int) -> DataFrame:
    """The documents with the slot that each belongs to."""
    return docs.withColumn("slot", F.pmod(F.floor(F.pmod("doc_id", F.lit(ID_PRIME)) * 40503 / 256), F.lit(slots)).cast("int"))


def _messages(slot: np.ndarray, answer: bool, hashes: np.ndarray, doc_ids: np.ndarray) -> pa.RecordBatch:
    """One row for each slot with all its hashes and their documents."""
    order = np.lexsort((doc_ids, slot))  # runs of one doc_id compress well
    slot, cuts = np.unique(slot[order], return_index=True)
    offsets = pa.py_buffer((8 * np.append(cuts, len(order))).astype(np.int32))
    packed = [pa.Array.from_buffers(pa.binary(), len(slot), [None, offsets, pa.py_buffer(np.ascontiguousarray(v[order]))]) for v in (hashes, doc_ids)]
    return pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array(np.full(len(slot), answer)), *packed],
                                      names=["slot", "answer", "hashes", "doc_ids"])


def _unpacked(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.frombuffer(b"".join(messages.column(c).to_pylist()), kind) for c, kind in (("hashes", np.uint64), ("doc_ids", np.int64)))


def _sorted_pairs(hashes: np.ndarray, doc_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct (hash, doc_id) in order, which of them begin a hash, which belong to a hash of several."""
    order = np.lexsort((doc_ids, hashes))
    hashes, doc_ids = hashes[order], doc_ids[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc_ids[1:] != doc_ids[:-1])
    hashes, doc_ids = hashes[new], doc_ids[new]
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    return hashes, doc_ids, first, ~first | ~np.append(first[1:], True)


def _asked(hashes: np.ndarray, doc_ids: np.ndarray, slots: int, originals: bool) -> Iterator[pa.RecordBatch]:
    """Ask once for each hash; what this task's own documents already settle is an answer."""
    hashes, doc_ids, first, several = _sorted_pairs(hashes, doc_ids)
    yield _messages((hashes[first] >> np.uint64(20)) % np.uint64(slots), False, hashes[first], doc_ids[first])
    known = several if originals else ~first
    yield _messages(_slot_of(doc_ids[known], slots), True, hashes[known], doc_ids[known])


def _answers(slots: int, originals: bool):
    """Tell documents which of their hashes others have too: all of these documents with
    `originals`, else those of which a smaller doc_id has the hash."""
    def run(rows: pa.Table) -> pa.Table:
        hashes, doc_ids, first, several = _sorted_pairs(*_unpacked(rows.filter(pc.invert(rows.column("answer")))))
        told = several if originals else ~first
        known = _unpacked(rows.filter(rows.column("answer")))
        hashes, doc_ids = np.concatenate([hashes[told], known[0]]), np.concatenate([doc_ids[told], known[1]])
        return pa.Table.from_batches([_messages(_slot_of(doc_ids, slots), True, hashes, doc_ids)])
    return run


def _places(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Word hashes, each word's doc_id, its place and how many words follow."""
    words, bounds = word_hashes(batch.column("text"))
    lengths = np.diff(bounds)
    place = np.arange(len(words)) - np.repeat(bounds[:-1], lengths)
    return words, np.repeat(batch.column("doc_id").to_numpy(), lengths), place, np.repeat(lengths, lengths) - place


def _anchors(words: np.ndarray, place: np.ndarray, left: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the anchors and their hashes."""
    width = window - PERIOD + 1
    at = np.flatnonzero(np.isin(place % PERIOD, COVER) & (left >= width) & (place + left >= window))
    return at, window_hashes(words, width)[at]


def dedup_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the words that stay, joined by single spaces).

    Words stand between ASCII white space. Each word goes that lies in a run of `window` words which
    also stands in a document with a smaller doc_id; what counts are the texts as they came. `window`
    must exceed PERIOD. A null or empty text has no words. Rows without a doc_id stay whole and
    remove nothing; rows that repeat a doc_id don't remove each other's words. An empty table gives
    an empty result."""
    docs = texts(docs)
    unnamed, docs = docs.where("doc_id is null"), docs.where("doc_id is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = 1 + size // SLOT_BYTES

    def ask_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, doc_ids, place, left = _places(batch)
            at, hashes = _anchors(words, place, left, window)
            yield from _asked(hashes, doc_ids[at], slots, originals=True)

    def ask_windows(documents: pa.Table, answers: pa.Table) -> pa.Table:
        shared, found = np.unique(_unpacked(answers)[0]), []
        for batch in small_batches(iter(documents.combine_chunks().to_batches())) if len(shared) else ():
            words, doc_ids, place, left = _places(batch)
            at, hashes = _anchors(words, place, left, window)
            hits = np.zeros(len(words) + PERIOD + 1, np.int64)
            hits[at[np.isin(hashes, shared)] + 1] = 1
            hits = np.cumsum(hits)
            at = np.flatnonzero((hits[PERIOD:PERIOD + len(words)] > hits[:len(words)]) & (left >= window))
            found.append((window_hashes(words, window)[at], doc_ids[at]))
        hashes, doc_ids = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, kind) for i, kind in ((0, np.uint64), (1, np.int64)))
        return pa.Table.from_batches(list(_asked(hashes, doc_ids, slots, originals=False)))

    def remove(documents: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, doc_ids = _unpacked(answers)
        order = np.argsort(doc_ids, kind="stable")
        owners, cuts = np.unique(doc_ids[order], return_index=True)
        copied = dict(zip(owners.tolist(), np.split(hashes[order], cuts[1:])))
        rows = []
        for batch in small_batches(iter(documents.combine_chunks().to_batches())):
            words, bounds = word_hashes(batch.column("text")) if copied else (None, None)
            for i, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())):
                kept = text.encode().split()
                total = len(kept)
                if doc_id in copied:
                    covered = np.zeros(total + window, np.int64)
                    at = np.flatnonzero(np.isin(window_hashes(words[bounds[i]:bounds[i + 1]], window), copied[doc_id]))
                    covered[at] += 1
                    covered[at + window] -= 1
                    kept = [w for w, c in zip(kept, np.cumsum(covered).tolist()) if not c]
                rows.append((doc_id, total, total - len(kept), b" ".join(kept).decode()))
        return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(
            (("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())))})

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = pa.table({"hashes": pa.array([], pa.binary()), "doc_ids": pa.array([], pa.binary())})
        for batch in small_batches(batches):
            yield from remove(pa.Table.from_batches([batch]), nothing).to_batches()

    grouped = dealt(docs, slots).groupBy("slot")
    anchors = docs.mapInArrow(ask_anchors, MESSAGES).groupBy("slot").applyInArrow(_answers(slots, originals=True), MESSAGES)
    windows = (grouped.cogroup(anchors.groupBy("slot")).applyInArrow(ask_windows, MESSAGES)
               .groupBy("slot").applyInArrow(_answers(slots, originals=False), MESSAGES))
    result = "doc_id long, n_words long, n_removed long, kept string"
    return grouped.cogroup(windows.groupBy("slot")).applyInArrow(remove, result).unionByName(unnamed.mapInArrow(keep, result))
