"""Pack documents into training sequences of fixed length.

Documents are dealt at random over the tasks, and each task packs them in
groups of bounded size: first-fit decreasing, with the free room of the bins
in a tournament tree that finds the first bin with room in logarithmic time.
What first-fit leaves open is closed by cutting the documents of the emptiest
bins over the gaps of the others; the last few tokens of a group go into
sequences whose length is a power of two, which need no padding.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.llm.storage import stored

SEQUENCE = 4096
GROUP_TOKENS = 1 << 20
CACHED_WORDS = 400_000
LAST_LATIN = "\u024f"
_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
           "sequence_id long, offset long")


class RoomTree:
    """Free room of bins; a parent holds the larger room of its two children."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.room = [room] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """Put ``size`` into the first bin with room for it and return the bin."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            node += room[node] < size
        room[node] -= size
        bin_ = node - self.leaves
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return bin_


def plan_group(lengths: list[int], capacity: int = SEQUENCE) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of ``(document, start, length)``, for documents of the given lengths.

    Each sequence is full or has a power of two as its length; each token is
    in exactly one.
    """
    full, rests = [], []
    for doc, n in enumerate(lengths):
        full += [[(doc, start, capacity)] for start in range(0, n - capacity + 1, capacity)]
        if n % capacity:
            rests.append((n % capacity, doc, n - n % capacity))
    tree, bins = RoomTree(max(len(rests), 1), capacity), {}
    for size, doc, start in sorted(rests, key=lambda r: (-r[0], r[1])):
        bins.setdefault(tree.take(size), []).append((doc, start, size))
    by_fill = sorted(bins.values(), key=lambda b: -sum(p[2] for p in b))
    gaps = sum(capacity - sum(p[2] for p in b) for b in by_fill)
    loose: list[tuple[int, int, int]] = []
    while by_fill and gaps > 0:  # empty bins until their pieces close the gaps of the others
        last = by_fill.pop()
        gaps -= capacity
        loose += last
    for b in by_fill:
        _pour(loose, b, capacity - sum(p[2] for p in b))
    while left := sum(p[2] for p in loose):
        by_fill.append(_pour(loose, [], min(capacity, 1 << left.bit_length() - 1)))
    return full + by_fill


def _pour(loose: list, into: list, room: int) -> list:
    """Move ``room`` tokens from the loose pieces into a sequence, cutting the last piece if need be."""
    while room:
        doc, start, size = loose.pop()
        taken = min(size, room)
        into.append((doc, start, taken))
        room -= taken
        if taken < size:
            loose.append((doc, start + taken, size - taken))
    return into


def _encoded(tokenizer, texts: list[str]) -> Iterator[bytes]:
    for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False):
        yield struct.pack(f"<{len(e)}I", *e.ids)


class WordEncoder:
    """Token ids of whole texts, as little-endian 32-bit bytes.

    ``by_word`` is for tokenizers that drop white space and then split each
    word by a pattern into pieces that no token crosses. Distinct words and
    pieces are then encoded once and kept. When the words get too many, those
    that have not been seen since the last time are forgotten. Words beyond
    Latin script, with unprintable characters or with a special token go to the
    tokenizer whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end = struct.pack("<I", end_id)
        self.by_word, self.words, self.earlier, self.pieces = by_word, {}, {}, {}
        if by_word:
            parts = json.loads(tokenizer_json)
            split, into_bytes = parts["pre_tokenizer"]["pretokenizers"]
            self.split = regex.compile(split["pattern"]["Regex"]).findall
            self.special = [t["content"] for t in parts["added_tokens"]]
            self.piece_tokenizer = Tokenizer.from_str(json.dumps(
                parts | {"normalizer": None, "added_tokens": [], "pre_tokenizer": into_bytes}))
            vocabulary, suffix = parts["model"]["vocab"], parts["model"].get("end_of_word_suffix")
            self.ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_piece[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _piece_ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece: from a single call if every piece has a token that can only be its last."""
        together = self.piece_tokenizer.encode_batch_fast([pieces], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(together[0].ids, "<u4")
        ends = 4 * (np.flatnonzero(self.ends_piece[ids]) + 1)
        if len(ends) != len(pieces):
            return list(_encoded(self.piece_tokenizer, pieces))
        data = ids.tobytes()
        return [data[a:b] for a, b in pairwise([0, *ends.tolist()])]

    def _learn(self, words: list[bytes]) -> None:
        if len(self.pieces) > CACHED_WORDS:
            self.pieces = {}
        known, text = self.pieces, b"\n".join(words).decode()
        special = any(t in text for t in self.special)
        whole, single, several = [], {}, {}
        for word, form, as_written in zip(words, text.lower().split("\n"), text.split("\n"), strict=True):
            # Up to LAST_LATIN every character is composed already, so lower case is all that the tokenizer changes.
            if not word.isascii() and max(as_written + form) > LAST_LATIN:
                whole.append(word)
            elif form.isalpha():
                single[word] = form
            elif form.isprintable() and not (special and any(t in as_written for t in self.special)):
                several[word] = self.split(form)
            else:
                whole.append(word)
        self.words.update(zip(whole, _encoded(self.tokenizer, [w.decode() for w in whole]), strict=True))
        new = list(set(single.values()).union(*several.values()).difference(known))
        known.update(zip(new, self._piece_ids(new), strict=True))
        self.words.update(zip(single, map(known.__getitem__, single.values()), strict=True))
        self.words.update(zip(several, [b"".join([known[p] for p in pieces]) for pieces in several.values()], strict=True))

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        if not self.by_word:
            for text in texts:
                yield from (ids + self.end for ids in _encoded(self.tokenizer, [text]))
            return
        for part in range(0, len(texts), 64):
            split = [t.encode().split() for t in texts[part:part + 64]]  # bytes split at ASCII white space only
            if len(self.words) > CACHED_WORDS:
                self.words, self.earlier = {}, self.words
            new, earlier = set().union(*split).difference(self.words), self.earlier
            self.words.update([(w, earlier[w]) for w in new if w in earlier])
            new = list(new.difference(earlier))
            for i in range(0, len(new), 10_000):
                self._learn(new[i:i + 10_000])
            for words in split:
                yield b"".join(map(self.words.__getitem__, words)) + self.end


@lru_cache(maxsize=1)
def _encoder(*settings) -> WordEncoder:
    """One encoder for all tasks of a Python worker: what it has learned stays, and memory is taken once."""
    return WordEncoder(*settings)


def packed(docs: DataFrame, tokenizer_file: str, end_id: int = 2, by_word: bool = True) -> DataFrame:
    """Pieces of every document of ``docs`` (``doc_id, text``) and their places in sequences.

    Each document is its text's ids and ``end_id``; null texts count as
    empty, and rows that repeat are packed as often as they occur. An empty
    table gives no pieces. The result is written once and read back: which
    documents share a sequence depends on the order in which rows reach a task,
    so a task that ran again for a later step could pack them otherwise.
    """
    shared = docs.sparkSession.sparkContext.broadcast((Path(tokenizer_file).read_text(encoding="utf-8"), end_id, by_word))

    def pack(batches):
        encode = _encoder(*shared.value)
        sequence, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = part["text"].to_pylist()
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(texts), strict=True):
                    held.append((doc_id, ids))
                    size += len(ids) // 4
                    if size >= GROUP_TOKENS:
                        sequence, out = _pieces(held, sequence)
                        yield out
                        held, size = [], 0
        yield _pieces(held, sequence)[1]

    mixed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartition(F.rand(seed=11))
    return stored(mixed.mapInArrow(pack, _PIECES), "packed-pieces")


def _pieces(docs: list[tuple], sequence: int) -> tuple[int, pa.RecordBatch]:
    rows = []
    for pieces in plan_group([len(ids) // 4 for _, ids in docs]):
        offset = 0
        for doc, start, length in pieces:
            doc_id, ids = docs[doc]
            crc = zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)])
            rows.append((doc_id, start, length, crc, len(ids) // 4, sequence, offset))
            offset += length
        sequence += 1
    columns = zip(*rows, strict=True) if rows else [[]] * 7
    names = [c.split()[0] for c in _PIECES.split(", ")]
    return sequence, pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
