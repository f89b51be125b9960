"""Fast exact encoding of Arrow text batches with the BPE vocabulary of a `tokenizers` file.

No token reaches across certain white space, so a text may be cut there and each distinct piece of
a batch encoded once. Pieces of plain characters are merged by `tiktoken`, which takes the same
vocabulary as ranks and is several times faster; all others go through `tokenizers` itself. The
ids are those that `tokenizers` gives for the whole text.
"""

from __future__ import annotations

import functools
import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chatpulse.llm.corpus import take_ragged

#: Marks the end of a word in vocabularies that have tokens of their own for it.
END = "\x01"
#: Visible ASCII and the letters of Latin-1: the same letters, digits and white space to all libraries.
PLAIN = "!-~À-ÖØ-öø-ÿ"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_text(path: str) -> str:
    """The tokenizer's JSON, which jobs broadcast: the tasks' machines need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def token_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes of every token id. Byte-level vocabularies write each byte as a printable
    character, those without one counted up from U+0100; a word's end becomes END."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    model = json.loads(tokenizer_json)
    suffix = model["model"].get("end_of_word_suffix") or ""
    table = {}
    for token, i in model["model"]["vocab"].items():
        ends = suffix and token.endswith(suffix)
        table[i] = bytes(byte_of.get(c, 0) for c in (token.removesuffix(suffix) if ends else token)) + END.encode() * bool(ends)
    table |= {t["id"]: t["content"].encode() for t in model["added_tokens"]}
    return [table.get(i, b"") for i in range(max(table) + 1)]


class Encoder:
    """Encodes many short pieces; made once in each Python worker."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        model = json.loads(tokenizer_json)
        self.special = [t["content"] for t in model["added_tokens"]]
        self.marks_ends = bool(model["model"].get("end_of_word_suffix"))
        # Lower ranks merge first: single bytes, then the words' last letters with END, then the
        # merges in the order of their ids.
        ordinary = {t: i for i, t in enumerate(token_bytes(tokenizer_json)) if t and t.decode("utf-8", "ignore") not in self.special}
        singles = {bytes([b]): ordinary.get(bytes([b]), 0) for b in range(256)}
        lasts = {t: i for t, i in ordinary.items() if self.marks_ends and len(t) == 2 and t[1:] == END.encode()}
        ranked = singles | lasts | {t: i for t, i in sorted(ordinary.items(), key=lambda x: x[1]) if t not in singles and t not in lasts}
        self.id_of_rank = np.fromiter(ranked.values(), np.uint32, len(ranked))
        self.size_of_rank = np.fromiter(map(len, ranked), np.int64, len(ranked))
        pattern = (f"[^{END}]*{END}" if self.marks_ends else
                   r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
        self.ranks = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(ranked)}, special_tokens={})

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row and the offsets of each piece's ids. Pieces are words
        without white space or, in vocabularies with it, words after a space."""
        plain = pc.match_substring_regex(pieces, f"^{'' if self.marks_ends else ' '}[{PLAIN}]+$")
        for token in self.special:
            plain = pc.and_(plain, pc.invert(pc.match_substring(pieces, token)))
        plain = plain.to_numpy(zero_copy_only=False)
        parts = [self._merge(pieces.filter(pa.array(plain))), self._encode(pieces.filter(pa.array(~plain)))]
        ids = np.concatenate([ids for ids, _ in parts])
        offsets = np.concatenate([parts[0][1], parts[1][1][1:] + parts[0][1][-1]])
        place = np.empty(len(pieces), np.int64)
        place[plain], place[~plain] = np.arange(plain.sum()), np.arange(plain.sum(), len(pieces))
        return take_ragged(ids, offsets, place)

    def _merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.marks_ends:  # mark the end of every part that the vocabulary splits words into
            pieces = pc.replace_substring_regex(pc.utf8_lower(pieces), r"('s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+)", rf"\1{END}")
        ranks = [np.zeros(0, np.uint32)]
        for at in range(0, len(pieces), 50_000):
            ranks.append(self.ranks.encode_to_numpy("".join(pieces.slice(at, 50_000).to_pylist())))
        ranks = np.concatenate(ranks)
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(pieces).to_numpy(zero_copy_only=False))])
        return self.id_of_rank[ranks], np.searchsorted(np.concatenate([[0], np.cumsum(self.size_of_rank[ranks])]), ends)

    def _encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for at in range(0, len(pieces), 10_000):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces.slice(at, 10_000).to_pylist(), add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        return np.concatenate(ids), np.cumsum(np.concatenate(lengths))


@functools.lru_cache(maxsize=2)
def load_encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces between ASCII white space, and where those of each text begin and end."""
    lists = pc.ascii_split_whitespace(texts)
    words, bounds = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    filled = pc.not_equal(words, "")  # white space at the ends of a text leaves empty pieces
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return words.filter(filled), before[bounds]


def encode_words(encoder: Encoder, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts with a vocabulary that drops white space and ends tokens at it.

    Returns the ids of all texts in a row and the offsets of each text's ids; `end_id`, if given,
    closes every text."""
    words, bounds = words_of(texts)
    coded = words.dictionary_encode()
    ids, offsets = encoder.encode(coded.dictionary)
    codes = coded.indices.to_numpy()
    if end_id is not None:
        ids, offsets = np.append(ids, np.uint32(end_id)), np.append(offsets, offsets[-1] + 1)
        codes = np.insert(codes, bounds[1:], len(offsets) - 2)
        bounds = bounds + np.arange(len(bounds))
    flat, starts = take_ragged(ids, offsets, codes)
    return flat, starts[bounds]
