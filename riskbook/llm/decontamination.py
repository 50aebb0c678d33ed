"""Find benchmark passages in documents by a prefix-filtered set join.

Every run of ten consecutive item words (a whole item, if it is shorter) is
a window, seen as the set of its five-word shingles. A document that holds a
window holds all of its shingles, so by the prefix filter for full
containment one shingle per window is enough to find candidates: the one
that is rarest in the documents. The place of the shingle in its window and
the lengths of both texts bound where the window can lie; there the words
themselves are compared. Candidates are looked up in blocks of the benchmark
of bounded size, so a benchmark of any size is handled without a join that
moves the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.llm.storage import fingerprint, lookup_join, stored
from riskbook.llm.wordhash import ALPHANUMERIC, hashed_words, joined, text_blocks

WINDOW = 10
SHINGLE = 5
BLOCK_BYTES = 8_000_000
_HITS = "fp1 long, fp2 long, first int, last int, item string"


class _Windows:
    """The windows of one block of items as flat arrays, looked up by one shingle each."""

    def __init__(self, items: pa.Table):
        self.items = np.array(items["item"].to_pylist(), dtype=object)
        blocks = [(first, *hashed_words(data, offsets, ALPHANUMERIC)) for first, data, offsets in text_blocks(items["text"])]
        self.words = np.concatenate([w for _, w, _ in blocks] or [np.zeros(0, np.uint64)])
        lengths = np.concatenate([np.diff(bounds) for *_, bounds in blocks] or [np.zeros(0, int)])
        sizes = np.minimum(lengths, WINDOW)
        n_windows = np.where(lengths > 0, lengths - sizes + 1, 0)
        self.item = np.repeat(np.arange(len(lengths)), n_windows)
        within = np.arange(len(self.item)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
        self.begin = (np.cumsum(lengths) - lengths)[self.item] + within
        self.size = sizes[self.item]
        self.shingle_sizes = sorted({min(SHINGLE, int(s)) for s in np.unique(self.size)})
        self.known = np.unique(np.concatenate([h for *_, h in self._shingles()] or [np.zeros(0, np.uint64)]))

    def _shingles(self) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Windows of one size, and the shingles at each place in them."""
        for size in np.unique(self.size):
            runs, own = joined(self.words, min(SHINGLE, int(size))), np.flatnonzero(self.size == size)
            for place in range(max(1, int(size) - SHINGLE + 1)):
                yield own, place, runs[self.begin[own] + place]

    def keep_rarest(self, shingles: np.ndarray, counts: np.ndarray) -> _Windows:
        """Look each window up by the shingle that the documents hold least often."""
        n = np.zeros(len(self.known), np.int64)
        n[np.searchsorted(self.known, shingles)] = counts
        rarity = np.empty(len(n), np.int64)
        rarity[np.lexsort((self.known, n))] = np.arange(len(n))
        best = np.full(len(self.item), len(n), np.int64)
        self.place = np.zeros(len(self.item), np.int64)
        self.shingle = np.zeros(len(self.item), np.uint64)
        for own, place, h in self._shingles():
            r = rarity[np.searchsorted(self.known, h)]
            better = r < best[own]
            own = own[better]
            best[own], self.place[own], self.shingle[own] = r[better], place, h[better]
        order = np.argsort(self.shingle, kind="stable")
        for name in ("item", "begin", "size", "place", "shingle"):
            setattr(self, name, getattr(self, name)[order])
        self.known = np.unique(self.shingle)
        return self

    def _candidates(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and hashes of the words' shingles that may be known."""
        bits = np.zeros(1 << 20, bool)
        bits[self.known >> np.uint64(44)] = True
        for k in self.shingle_sizes:
            runs = joined(words, k)
            at = np.flatnonzero(bits[runs >> np.uint64(44)])
            yield at, runs[at]

    def count(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Known shingles among the words, with how often each occurs."""
        hits = [h[np.isin(h, self.known)] for _, h in self._candidates(words)]
        return np.unique(np.concatenate(hits or [np.zeros(0, np.uint64)]), return_counts=True)

    def find(self, words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, str, int, int]]:
        """``(text, item, first word, last word + 1)`` of every window in the texts, sorted."""
        found = []
        for at, h in self._candidates(words):
            low, high = np.searchsorted(self.shingle, h, "left"), np.searchsorted(self.shingle, h, "right")
            n = high - low
            entry = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
            at = np.repeat(at, n)
            start, row = at - self.place[entry], np.searchsorted(bounds, at, "right") - 1
            fits = (start >= bounds[row]) & (start + self.size[entry] <= bounds[row + 1])
            start, row, entry = start[fits], row[fits], entry[fits]
            for j in range(WINDOW):
                same = j >= self.size[entry]
                more = np.flatnonzero(~same)
                same[more] = words[start[more] + j] == self.words[self.begin[entry[more]] + j]
                start, row, entry = start[same], row[same], entry[same]
            first = start - bounds[row]
            found += zip(row.tolist(), self.items[self.item[entry]], first.tolist(),
                         (first + self.size[entry]).tolist(), strict=True)
        return sorted(found)


def _item_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """The benchmark's items in blocks of about ``BLOCK_BYTES`` bytes, one at a time on the driver."""
    items = stored(benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
                   .filter(F.col("text").isNotNull()).distinct(), "benchmark-items")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(total // BLOCK_BYTES) + 1
    for block in range(n):
        yield items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == block).toArrow()


def passage_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Occurrences of windows: text fingerprint, word range ``[first, last)`` and item.

    Occurrences of one item that overlap or touch are given as one range.
    """
    texts = docs.select("text", *fingerprint(F.col("text")))
    spark = docs.sparkSession
    found = []
    for items in _item_blocks(benchmark):
        windows = spark.sparkContext.broadcast(_Windows(items))

        def count(batches, windows=windows):
            for batch in batches:
                for _, data, offsets in text_blocks(batch["text"]):
                    h, n = windows.value.count(hashed_words(data, offsets, ALPHANUMERIC)[0])
                    yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(n)], ["shingle", "n"])

        rows = (texts.select("text").mapInArrow(count, "shingle long, n long")
                .groupBy("shingle").agg(F.sum("n").alias("n")).toArrow())  # at most one per known shingle
        lookup = spark.sparkContext.broadcast(
            _Windows(items).keep_rarest(rows["shingle"].to_numpy().view(np.uint64), rows["n"].to_numpy()))

        def find(batches, lookup=lookup):
            for batch in batches:
                fp1, fp2 = batch["fp1"].to_numpy(), batch["fp2"].to_numpy()
                for start, data, offsets in text_blocks(batch["text"]):
                    words, bounds = hashed_words(data, offsets, ALPHANUMERIC)
                    out = _merged(lookup.value.find(words, bounds))
                    rows = [start + x[0] for x in out]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(fp1[rows]), pa.array(fp2[rows]),
                         pa.array([x[2] for x in out], pa.int32()), pa.array([x[3] for x in out], pa.int32()),
                         pa.array([x[1] for x in out], pa.string())], ["fp1", "fp2", "first", "last", "item"])

        found.append(stored(texts.mapInArrow(find, _HITS), "passage-hits"))
    return reduce(DataFrame.unionByName, found)


def _merged(spans: list[tuple]) -> list[tuple]:
    out: list[tuple] = []
    for row, item, first, last in spans:
        if out and out[-1][:2] == (row, item) and first <= out[-1][3]:
            out[-1] = (row, item, out[-1][2], max(last, out[-1][3]))
        else:
            out.append((row, item, first, last))
    return out


def contaminated_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per distinct text that holds a window: fingerprint, ``n_hit`` and ``items`` (sorted)."""
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("first", "last"))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(s["last"] - F.greatest(s["first"], acc["end"]), F.lit(0))).alias("n"),
            F.greatest(s["last"], acc["end"]).alias("end")),
        lambda acc: acc["n"])
    hits = passage_hits(docs, benchmark).distinct()
    return stored(hits.groupBy("fp1", "fp2").agg(covered.cast("long").alias("n_hit"),
                                                 F.array_sort(F.collect_set("item")).alias("items")),
                  "contaminated-texts")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words inside benchmark passages, and the items found.

    ``docs`` needs ``doc_id`` and ``text``; ``benchmark`` needs ``item_id``
    and ``text``. Null and empty texts have no words and no hits, repeated
    documents get equal rows, repeated items count under each of their ids,
    and an empty benchmark leaves every document clean.
    """
    separators = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    spaced = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), separators, " ")
    n_words = F.size(F.array_remove(F.split(spaced, " "), "")).cast("long")
    rows = docs.select("doc_id", n_words.alias("n_words"), *fingerprint(F.col("text")))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return lookup_join(rows, contaminated_texts(docs, benchmark), ["fp1", "fp2"]).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        items.alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no benchmark window."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")
    return (lookup_join(docs.select(row, *fingerprint(F.col("text"))), contaminated_texts(docs, benchmark),
                        ["fp1", "fp2"], "left_anti").select("_row.*"))
