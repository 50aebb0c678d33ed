"""Align the tokens of two tokenizers and count which of their ids go together.

Both tokenizers encode every document. Where tokens of both end at the same
byte, the text is cut into groups; all pairs of tokens within a group are
links. How many documents link a pair of ids shows which ids stand for each
other, as needed to carry embeddings from one vocabulary to another.

The counts come from external sorting: each block of documents becomes one
zstd-compressed run of pair-document records for each radix of the first id.
A heap merges the runs of a radix and adds up each pair's documents. Since
pairs arrive ordered by their first id, its highest count is known as soon as
the id ends. The counts then stream back along the same runs, and each block
adds up what its documents received.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.llm.storage import scratch, stored

RADIXES = 32
RUN_LINKS = 1 << 20
RUN_DOCUMENTS = 1 << 20
ID_BITS = 20
MERGE_WIDTH = 32
MERGE_ROWS = 1 << 16
KNOWN_WORDS = 400_000
PARTITION_BYTES = 64_000_000
SPACE = "▁"
_RUNS = "run long, radix int, pairs binary, records binary"
_COUNTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_REPORT = _COUNTS + ", n_best long, count_sum long"
_PAIRS = "radix int, pairs binary, records binary"


def packed_arrays(*arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers as one zstd frame; read with :func:`unpacked`."""
    head = np.array([len(arrays), *(len(a) for a in arrays)], "<i8")
    return zstandard.compress(b"".join([head.tobytes(), *(a.astype("<i8").reshape(-1, 1).view(np.uint8).T.tobytes() for a in arrays)]), 1)


def unpacked(frame: bytes) -> list[np.ndarray]:
    data = zstandard.decompress(frame)
    n = int(np.frombuffer(data, "<i8", 1)[0])
    out, at = [], 8 * (n + 1)
    for size in np.frombuffer(data, "<i8", n, 8).tolist():
        out.append(np.ascontiguousarray(np.frombuffer(data, np.uint8, 8 * size, at).reshape(8, size).T).view("<i8").ravel())
        at += 8 * size
    return out


def merged_runs(runs: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Add up sorted runs of distinct keys and counts, in order of the keys.

    A heap names the run whose current part ends first; up to that key, every
    run is complete and can be added up.
    """
    runs = [r for r in runs if len(r[0])]
    at = [0] * len(runs)
    last = lambda i: int(runs[i][0][min(at[i] + MERGE_ROWS, len(runs[i][0])) - 1])
    heap = [(last(i), i) for i in range(len(runs))]
    heapq.heapify(heap)
    while heap:
        bound, keys, counts = heap[0][0], [], []
        for i, (k, c) in enumerate(runs):
            end = at[i] + int(np.searchsorted(k[at[i]:at[i] + MERGE_ROWS], bound, "right"))
            keys.append(k[at[i]:end])
            counts.append(c[at[i]:end])
            at[i] = end
        while heap and heap[0][0] <= bound:
            i = heapq.heappop(heap)[1]
            if at[i] < len(runs[i][0]):
                heapq.heappush(heap, (last(i), i))
        key, where = np.unique(np.concatenate(keys), return_inverse=True)
        yield key, np.bincount(where, np.concatenate(counts), len(key)).astype(np.int64)


def _byte_values() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class TokenAligner:
    """Groups and links of texts under a byte-level tokenizer (A) and a sentence-piece model (B).

    Neither tokenizer has tokens across the start of a space or line break that
    follows a visible character. So texts are cut there, and each distinct
    part is encoded and aligned once. A part whose tokens do not spell it out
    makes the whole text have no tokens.
    """

    PARTS = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_tokenizer)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_proto=piece_model)
        values = _byte_values()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(values[c] for c in token) if all(c in values for c in token) else token.encode()
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if is_byte else p.replace(SPACE, " ").encode() for p, is_byte in pieces]
        self.whole = any("\n" in p or SPACE in p.lstrip(SPACE) for p, _ in pieces)
        self.size_a = np.array([len(x) for x in self.bytes_a])
        self.size_b = np.array([len(x) for x in self.bytes_b])
        self.printed = [f"{i}{end}".encode() for end in ",|;" for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.shown: list[bytes | None] = []
        self.numbers = np.zeros((0, 5), np.int64)
        self.links = np.zeros(0, np.int64)

    def parts(self, text: str) -> list[str]:
        return [" " + text] if self.whole else self.PARTS.findall(" " + text)

    def _encoded(self, parts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        a = [e.ids for e in self.a.encode_batch_fast(parts, add_special_tokens=False)]
        if self.whole:
            return a, self.b.encode([p[1:] for p in parts], num_threads=1)
        # The model puts a space before every text; behind a line break, a part is read as it stands.
        return a, [ids[2:] for ids in self.b.encode(["\n" + p for p in parts], num_threads=1)]

    def learn(self, parts: list[str]) -> None:
        """Encode and align parts that are not known yet."""
        of_a, of_b = self._encoded(parts)
        good = [b"".join([self.bytes_a[i] for i in x]) == (text := p.encode()) == b"".join([self.bytes_b[i] for i in y])
                for p, x, y in zip(parts, of_a, of_b, strict=True)]
        of_a, of_b = ([x if g else [] for x, g in zip(ids, good, strict=True)] for ids in (of_a, of_b))
        a, b = (np.fromiter((i for x in ids for i in x), np.int64) for ids in (of_a, of_b))
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        # Tokens of no bytes cannot be told apart by where they end, and real vocabularies have none.
        cuts = np.intersect1d(end_a, end_b, assume_unique=True)
        in_a, in_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        many_a, many_b = np.bincount(in_a, minlength=len(cuts)), np.bincount(in_b, minlength=len(cuts))
        first_a, first_b = np.cumsum(many_a) - many_a, np.cumsum(many_b) - many_b

        # Every A token meets each B token of its group.
        meets = many_b[in_a]
        from_a = np.repeat(np.arange(len(a)), meets)
        place = np.arange(len(from_a)) - np.repeat(np.cumsum(meets) - meets, meets)
        links = a[from_a] << ID_BITS | b[first_b[in_a[from_a]] + place]

        # Printed groups: A ids, then B ids, each with the sign that follows it.
        shown = np.zeros(len(a) + len(b), np.int64)
        vocabulary = len(self.printed) // 3
        last_a = np.arange(len(a)) == first_a[in_a] + many_a[in_a] - 1
        last_b = np.arange(len(b)) == first_b[in_b] + many_b[in_b] - 1
        shown[np.arange(len(a)) + first_b[in_a]] = a + vocabulary * last_a
        shown[np.arange(len(b)) + (first_a + many_a)[in_b]] = b + 2 * vocabulary * last_b
        printed = [self.printed[i] for i in shown.tolist()]

        n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in (of_a, of_b))
        stop_a, stop = np.cumsum(n_a), np.cumsum(n_a + n_b)
        total = lambda values: np.concatenate([[0], np.cumsum(values)])
        n_links = np.diff(total(meets)[np.concatenate([[0], stop_a])])
        n_groups = np.diff(total(last_a)[np.concatenate([[0], stop_a])])
        start = len(self.links) + np.cumsum(n_links) - n_links
        begin = 0
        for part, ok, end in zip(parts, good, stop.tolist(), strict=True):
            self.known[part] = len(self.shown)
            self.shown.append(b"".join(printed[begin:end]) if ok else None)
            begin = end
        self.numbers = np.concatenate([self.numbers, np.stack([n_a, n_b, n_groups, n_links, start], 1)])
        self.links = np.concatenate([self.links, links])

    def __call__(self, texts: list[str]) -> Iterator[tuple[np.ndarray, str, np.ndarray]]:
        """Of each text: numbers of A tokens, B tokens, groups and links; hash of the printed groups; the links."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        split = [self.parts(t) if t else [] for t in texts]
        new = list({p for parts in split for p in parts if p not in self.known})
        if new:
            self.learn(new)
        for parts in split:
            which = [self.known[p] for p in parts]
            shown = [self.shown[i] for i in which]
            if not which or None in shown:
                yield np.zeros(4, np.int64), "", np.zeros(0, np.int64)
                continue
            numbers = self.numbers[which]
            many, start = numbers[:, 3], numbers[:, 4]
            at = np.arange(int(many.sum())) + np.repeat(start - np.cumsum(many) + many, many)
            yield numbers[:, :4].sum(0), sha256(b"".join(shown)[:-1]).hexdigest(), self.links[at]


@lru_cache(maxsize=1)
def _aligner(byte_tokenizer: str, piece_model: bytes) -> TokenAligner:
    """One aligner for all tasks of a Python worker: what it has learned stays."""
    return TokenAligner(byte_tokenizer, piece_model)


def _radix(pairs: np.ndarray) -> np.ndarray:
    """The radix of a pair, from a mix of its first id, so that common ids spread."""
    return ((pairs >> ID_BITS) * 0x9E3779B1 >> 16) % RADIXES


def _run(number: int, docs: list[tuple], links: list[np.ndarray]) -> Iterator[tuple]:
    """The rows of one run: what is known of its documents (radix -1), and its records by radix."""
    table = pa.table([pa.array(c) for c in zip(*docs, strict=True)], [c.split()[0] for c in _COUNTS.split(", ")])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    yield number, -1, None, zstandard.compress(sink.getvalue(), 1)
    pairs, doc = np.concatenate(links), np.repeat(np.arange(len(links)), [len(x) for x in links])
    order = np.lexsort((doc, pairs))
    pairs, doc = pairs[order], doc[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1) | np.diff(doc, prepend=-1))
    times = np.diff(first, append=len(pairs))
    pairs, doc = pairs[first], doc[first]
    radix = _radix(pairs)
    for r in np.unique(radix).tolist():
        own = radix == r
        distinct, documents = np.unique(pairs[own], return_counts=True)
        yield number, r, packed_arrays(np.diff(distinct, prepend=0), documents), packed_arrays(doc[own], times[own])


def _rows(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Wide binary rows, in batches of a few."""
    names, kinds = zip(*(c.split() for c in schema.split(", ")), strict=True)
    arrow = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    for row in rows:
        yield pa.RecordBatch.from_arrays([pa.array([v], arrow[k]) for v, k in zip(row, kinds, strict=True)], list(names))


def alignment_runs(docs: DataFrame, byte_tokenizer_file: str, piece_model_file: str) -> DataFrame:
    """Encode ``docs`` and write the runs of their pair-document records."""
    with open(byte_tokenizer_file, encoding="utf-8") as a, open(piece_model_file, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((json.dumps(json.load(a)), b.read()))

    def encode(batches):
        align, number = _aligner(*shared.value), TaskContext.get().partitionId() << 32
        rows, links, size = [], [], 0
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.slice(at, 128)
                for doc_id, (numbers, digest, found) in zip(part["doc_id"].to_pylist(), align(part["text"].to_pylist()), strict=True):
                    rows.append((doc_id, *numbers.tolist(), digest))
                    links.append(found)
                    size += len(found)
                    if size >= RUN_LINKS or len(rows) == RUN_DOCUMENTS:
                        yield from _rows(_run(number, rows, links), _RUNS)
                        number, rows, links, size = number + 1, [], [], 0
        if rows:
            yield from _rows(_run(number, rows, links), _RUNS)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, _RUNS)


def _pair_table(runs: DataFrame) -> DataFrame:
    """Per radix, its pairs in order, the documents that link each, and the highest count of each first id."""
    def add(runs: list) -> tuple[np.ndarray, np.ndarray]:
        parts = list(merged_runs(runs))
        return tuple(np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64),) * 2

    def merge(batches):
        held: dict[int, list] = {}
        for batch in batches:
            for radix, frame in zip(batch["radix"].to_pylist(), batch["pairs"], strict=True):
                steps, documents = unpacked(frame.as_py())
                held.setdefault(radix, []).append((np.cumsum(steps), documents))
                if len(held[radix]) == MERGE_WIDTH:  # so that memory follows the distinct pairs, not the runs
                    held[radix] = [add(held[radix])]
        for radix, own in held.items():
            pairs, documents = add(own)
            starts = np.flatnonzero(np.diff(pairs >> ID_BITS, prepend=-1))
            highest = np.repeat(np.maximum.reduceat(documents, starts), np.diff(starts, append=len(pairs)))
            yield from _rows([(radix, packed_arrays(np.diff(pairs, prepend=0)), packed_arrays(documents, highest))], _PAIRS)

    return runs.filter("radix >= 0").select("radix", "pairs").repartition(RADIXES, "radix").mapInArrow(merge, _PAIRS)


def aligned_ids(docs: DataFrame, byte_tokenizer_file: str, piece_model_file: str) -> DataFrame:
    """``a_id, b_id, documents, is_best`` of every pair of ids that a document links.

    ``is_best`` marks the B ids that most documents link with the A id, ties included.
    """
    def show(batches):
        for batch in batches:
            for pairs, counts in zip(batch["pairs"], batch["records"], strict=True):
                keys, (documents, highest) = np.cumsum(unpacked(pairs.as_py())[0]), unpacked(counts.as_py())
                yield pa.RecordBatch.from_arrays([pa.array(keys >> ID_BITS), pa.array(keys & ((1 << ID_BITS) - 1)), pa.array(documents),
                                                  pa.array(documents == highest)], ["a_id", "b_id", "documents", "is_best"])

    with scratch(alignment_runs(docs, byte_tokenizer_file, piece_model_file), "alignment-runs") as runs:
        return stored(_pair_table(runs).mapInArrow(show, "a_id long, b_id long, documents long, is_best boolean"), "aligned-ids")


def _received(runs: DataFrame, table: DataFrame) -> DataFrame:
    """What the documents of each run receive from each radix: best links and the sum of counts."""
    size = runs.agg(F.sum(F.length("records") + F.length("pairs"))).first()[0] or 0
    tasks = max(int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PARTITION_BYTES))
    salts = max(1, -(-tasks // RADIXES))
    own = runs.filter("radix >= 0").select("radix", F.pmod(F.xxhash64("run"), F.lit(salts)).alias("salt"), "run", "pairs", "records")
    # The pairs of a radix go, once, to each of the tasks that share its runs.
    spread = table.select("radix", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).alias("salt"),
                          F.lit(-1).cast("long").alias("run"), "pairs", "records")
    mixed = own.unionByName(spread).repartition(tasks, "radix", "salt").sortWithinPartitions("radix", "salt", "run")

    def receive(batches):
        keys = counts = best = np.zeros(0, np.int64)
        for batch in batches:
            for radix, run, pairs, records in zip(*(batch[c] for c in ("radix", "run", "pairs", "records")), strict=True):
                steps, values = unpacked(pairs.as_py()), unpacked(records.as_py())
                if run.as_py() < 0:
                    keys, counts, best = np.cumsum(steps[0]), values[0], values[0] == values[1]
                    continue
                at = np.repeat(np.searchsorted(keys, np.cumsum(steps[0])), steps[1])
                doc, times = values
                total = np.zeros((2, int(doc.max()) + 1), np.int64)
                np.add.at(total[0], doc, times * best[at])
                np.add.at(total[1], doc, times * counts[at])
                yield from _rows([(run.as_py(), radix.as_py(), None, packed_arrays(*total))], _RUNS)

    return mixed.mapInArrow(receive, _RUNS)


def alignment_report(docs: DataFrame, byte_tokenizer_file: str, piece_model_file: str) -> DataFrame:
    """One row per document: ``doc_id``, its tokens, groups and links, and how common its links are.

    ``n_best`` counts links whose B id is among the most frequent ones of the A
    id, over all documents; ``count_sum`` adds the documents of each link's
    pair. Null and empty texts, and texts that the tokens of either side do not
    spell out, have zeros and an empty ``groups_sha256``. Rows that repeat count
    as documents of their own; an empty table gives no rows.
    """
    def collect(batches):
        rows = ((run.as_py(), radix.as_py(), records.as_py()) for batch in batches
                for run, radix, records in zip(*(batch[c] for c in ("run", "radix", "records")), strict=True))
        for _, parts in groupby(rows, key=lambda r: r[0]):
            known = pa.ipc.open_stream(zstandard.decompress(next(parts)[2])).read_all()
            total = np.zeros((2, len(known)), np.int64)
            for _, _, frame in parts:
                for own, add in zip(total, unpacked(frame), strict=True):
                    own[:len(add)] += add
            table = known.cast(pa.schema([(n, pa.string() if n == "groups_sha256" else pa.int64()) for n in known.column_names]))
            yield from (table.append_column("n_best", pa.array(total[0])).append_column("count_sum", pa.array(total[1])).to_batches())

    with scratch(alignment_runs(docs, byte_tokenizer_file, piece_model_file), "alignment-runs") as runs:
        with scratch(_pair_table(runs), "aligned-pairs") as table:
            parts = runs.filter("radix < 0").unionByName(_received(runs, table)).select("run", "radix", "records")
            return stored(parts.repartition("run").sortWithinPartitions("run", "radix").mapInArrow(collect, _REPORT), "alignment-report")
