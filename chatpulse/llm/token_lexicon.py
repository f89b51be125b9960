"""BPE encoding and decoding through a minimal acyclic transducer.

The corpus's most frequent pieces (a word with the space before it) are compiled into an acyclic
automaton that shares prefixes and suffixes. Numbers on its transitions add up to a piece's
number, which selects the piece's token ids. The compiled file lies in the shared folder, reaches
every machine through Spark's file distribution and is memory-mapped by the tasks. Pieces that
the lexicon lacks are merged by the tokenizer itself, so the ids are always exact.
"""

from __future__ import annotations

import functools
import io
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.corpus import map_arrow, take_ragged, text_bytes, texts, written
from chatpulse.llm.tokens import Encoder, load_encoder, token_bytes, tokenizer_text
from chatpulse.session import shared_dir
from chatpulse.sinks.paths import filesystem

#: Lead bytes of characters outside the Latin letters, among which Unicode has white space.
OTHER_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)

#: Bytes of the longest piece in the lexicon. A text without spaces is one piece, however long.
LONGEST_ENTRY = 64


def pieces_of(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before each single space that stands between two visible characters.

    Byte-level vocabularies start a new token at such a space whatever stands around it. Returns
    the pieces and where those of each text begin and end."""
    data, bounds = text_bytes(column)
    kind = np.zeros(256, np.uint8)  # 1: surely visible as the byte after, 2: as the byte before a space
    kind[0x21:0x7F] = 3
    kind[0xC3:0xF5] = 1
    kind[list(OTHER_LEADS)] = 0
    at = np.flatnonzero(data[1:-1] == 0x20) + 1
    before, lead = data[at - 1], data[at - 2]  # for at == 1 this is the last byte, which does no harm
    visible = (kind[before] & 2 > 0) | ((before >= 0x80) & (lead == 0xC3))
    cuts = at[visible & (kind[data[at + 1]] & 1 > 0)]
    full = bounds[:-1][np.diff(bounds) > 0]
    edges = np.union1d(cuts, np.append(full, len(data))) if len(data) else np.zeros(1, np.int64)
    pieces = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
    return pieces, np.searchsorted(edges, bounds)


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """The minimal automaton of the entries' keys and their id lists, as one array of numbers.

    Keys are added in sorted order; the states of a finished branch are replaced by equal ones
    that exist. A transition's number counts the keys that sort before those behind it."""
    register: dict[tuple, int] = {}
    final: list[bool] = []
    edges: list[tuple[tuple[int, int], ...]] = []
    size: list[int] = []

    def settled(state: list) -> int:
        key = (state[0], tuple(state[1]))
        if key not in register:
            register[key] = len(final)
            final.append(state[0])
            edges.append(key[1])
            size.append(state[0] + sum(size[target] for _, target in key[1]))
        return register[key]

    open_states: list[list] = [[False, []]]  # the path of the last key: [is a key, [(byte, state)]]
    last = b""

    def close(depth: int) -> None:
        while len(open_states) > depth + 1:
            done = settled(open_states.pop())
            open_states[-1][1].append((last[len(open_states) - 1], done))

    keys = sorted(entries)
    for key in keys:
        shared = next((i for i, (a, b) in enumerate(zip(key, last)) if a != b), min(len(key), len(last)))
        close(shared)
        open_states.extend([False, []] for _ in key[shared:])
        open_states[-1][0] = True
        last = key
    close(0)
    root = settled(open_states[0])

    rows = []
    for state, out in enumerate(edges):
        number = int(final[state])
        for byte, target in out:
            rows.append((state * 256 + byte, target, number))
            number += size[target]
    moves = np.array(rows, np.int64).reshape(-1, 3)
    lengths = np.array([len(entries[k]) for k in keys], np.int64)
    ids = np.array([i for k in keys for i in entries[k]], np.int64)
    return np.concatenate([[root, len(final), len(moves), len(keys)], np.array(final, np.int64),
                           moves.T.ravel(), np.concatenate([[0], np.cumsum(lengths)]), ids])


class Lexicon:
    """A compiled lexicon over a (memory-mapped) array; looks up many pieces side by side."""

    def __init__(self, numbers: np.ndarray):
        self.root, states, moves, keys = (int(x) for x in numbers[:4])
        cut = np.cumsum([4, states, moves, moves, moves, keys + 1])
        self.final, self.moves, self.targets, self.counts, self.offsets = (
            numbers[a:b] for a, b in zip(cut, cut[1:]))
        self.ids = numbers[cut[-1]:]

    def find(self, pieces: pa.Array) -> np.ndarray:
        """The number of each piece, or -1. All pieces advance through the automaton byte by byte."""
        data, offsets = text_bytes(pieces)
        found = np.full(len(pieces), -1, np.int64)
        if not len(self.moves):
            return found
        alive = np.arange(len(pieces))
        state, number = np.full(len(pieces), self.root), np.zeros(len(pieces), np.int64)
        at, end = offsets[:-1].copy(), offsets[1:]
        while len(alive):
            done = at[alive] == end[alive]
            ended = alive[done]
            found[ended] = np.where(self.final[state[ended]] > 0, number[ended], -1)
            alive = alive[~done]
            key = state[alive] * 256 + data[at[alive]]
            move = np.minimum(np.searchsorted(self.moves, key), len(self.moves) - 1)
            known = self.moves[move] == key
            alive, move = alive[known], move[known]
            state[alive] = self.targets[move]
            number[alive] += self.counts[move]
            at[alive] += 1
        return found


@functools.lru_cache(maxsize=1)
def _mapped(path: str) -> Lexicon:
    return Lexicon(np.load(path, mmap_mode="r"))


@functools.lru_cache(maxsize=1)
def _byte_table(tokenizer_json: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all token ids in a row, and their offsets."""
    tokens = token_bytes(tokenizer_json)
    return np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in tokens])])


def frequent_pieces(docs: DataFrame, limit: int) -> list[str]:
    """The `limit` most frequent pieces of at most LONGEST_ENTRY bytes over all texts, ties in alphabetical order."""
    def counts(batch: pa.RecordBatch) -> pa.RecordBatch:
        pieces = pieces_of(batch.column("text"))[0]
        found = pc.value_counts(pieces.filter(pc.less_equal(pc.binary_length(pieces), LONGEST_ENTRY)))
        return pa.RecordBatch.from_arrays([found.field(0).cast(pa.string()), found.field(1)], names=["piece", "n"])

    counted = written(map_arrow(docs.select("text"), counts, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
                      .withColumn("scale", F.floor(16 * F.log2("n")).cast("int")), "token_lexicon")
    # A histogram of the counts tells which pieces can be among the first, so only these are sorted.
    above, least = 0, 0
    for row in sorted(counted.groupBy("scale").count().collect(), reverse=True):
        above, least = above + row["count"], row.scale
        if above >= limit:
            break
    counted = counted.where(F.col("scale") >= least)
    return [r.piece for r in counted.orderBy(F.desc("n"), "piece").limit(limit).collect()]


def publish_lexicon(spark: SparkSession, numbers: np.ndarray) -> str:
    """Store a compiled lexicon in the shared folder and have Spark bring it to every machine."""
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = f"{shared_dir(spark)}/chatpulse/token_lexicon/{name}"
    content = io.BytesIO()
    np.save(content, numbers)
    fs, target = filesystem(spark, path)
    out = fs.create(target)
    out.write(content.getvalue())
    out.close()
    spark.sparkContext.addFile(path)
    return name


def encode_and_decode(docs: DataFrame, tokenizer_file: str, lexicon_size: int = 16_384) -> DataFrame:
    """Encode every whole text and decode the ids again: doc_id, n_tokens, ids, decoded.

    `ids` holds the token ids as little-endian 32-bit numbers. `tokenizer_file` is a byte-level BPE vocabulary; `lexicon_size` bounds the compiled pieces.
    A null text counts as empty: no ids, an empty decoded text. Repeated rows and null doc_ids
    are kept as they are, row by row; an empty table gives an empty result."""
    spark, docs = docs.sparkSession, texts(docs)
    tokenizer_json = tokenizer_text(tokenizer_file)
    frequent = frequent_pieces(docs, lexicon_size)
    ids, offsets = load_encoder(tokenizer_json).encode(pa.array(frequent, pa.string()))
    name = publish_lexicon(spark, compile_lexicon(
        {p.encode(): ids[a:b].tolist() for p, a, b in zip(frequent, offsets, offsets[1:])}))
    model = spark.sparkContext.broadcast(tokenizer_json)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        flat, bounds = encode_texts(load_encoder(model.value), _mapped(SparkFiles.get(name)), batch.column("text"))
        decoded = decode_ids(model.value, flat, bounds)
        ids = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(flat.astype("<u4"))])
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(bounds)), ids, pa.array(decoded, pa.string())],
                                          names=["doc_id", "n_tokens", "ids", "decoded"])
    return map_arrow(docs, run, "doc_id long, n_tokens long, ids binary, decoded string", 6 << 20)


def encode_texts(encoder: Encoder, lexicon: Lexicon, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row and where those of each text begin and end."""
    pieces, bounds = pieces_of(column)
    coded = pieces.dictionary_encode()
    distinct = coded.dictionary
    numbers = lexicon.find(distinct)
    known, unseen = np.flatnonzero(numbers >= 0), np.flatnonzero(numbers < 0)
    ids, offsets = take_ragged(lexicon.ids, lexicon.offsets, numbers[known])
    merged, merged_offsets = encoder.encode(distinct.take(pa.array(unseen)))
    place = np.empty(len(distinct), np.int64)
    place[np.concatenate([known, unseen])] = np.arange(len(distinct))
    flat, starts = take_ragged(np.concatenate([ids, merged]).astype(np.uint32),
                               np.concatenate([offsets, merged_offsets[1:] + offsets[-1]]),
                               place[coded.indices.to_numpy()])
    return flat, starts[bounds]


def decode_ids(tokenizer_json: str, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
    """The text of each slice of ids; bytes that are no valid UTF-8 become U+FFFD."""
    data, starts = take_ragged(*_byte_table(tokenizer_json), ids)
    at, whole = starts[bounds].tolist(), data.tobytes()
    return [whole[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:])]
