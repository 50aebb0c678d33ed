"""Remove lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are compared by their character shingles: the five characters from
every position, so that each character counts in any script. A line's
shingles get one MinHash order, on a circle with ``BANDS`` marks; the ``ROWS``
least hashes behind a mark are a band. Lines at the threshold agree on a
band with the chance that their first ``ROWS`` hashes there are all common,
so they share one of the bands in over 99 % of cases from 30 shingles on, and in
over 93 % with 15. Lines of ``LONG`` shingles or more have one hash more in a band:
they still meet in 99 % of cases, and unrelated ones, which grow with the
square of the corpus, ten times less often. A line's sketch holds, for each of
256 classes of shingles, whether their number is odd. Two sketches differ in at
most as many places as there are shingles in only one of the lines, so they
tell unrelated pairs apart without their texts, and never a similar one.
The exact Jaccard similarity of the hashed shingles then decides,
and of every connected group of lines the first one stays. A line's shingles
are one array in memory, about 100 bytes per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbook.llm.linking import components, crossing_pairs, star_pairs, with_component
from riskbook.llm.storage import NARROW_ROWS, fingerprint, finished, lookup_join, narrow, stored
from riskbook.llm.wordhash import character_runs, mix, text_blocks

SIMILARITY = 0.8
CHARACTERS = 5
BANDS = 16
ROWS = 5
LONG = 60
WORDS = 4
BLOCK = 100_000
STAR_ROUNDS = 2
HASH_BITS = 44
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PLACE = ("_id", "fp1", "fp2", "_line")
_WORDS = [f"w{i}" for i in range(WORDS)]


def shingles(line: Column) -> Column:
    """Hashes of the distinct runs of ``CHARACTERS`` characters from every position of a line.

    A shorter line has none and can only repeat exactly.
    """
    runs = F.regexp_extract_all(line, F.lit(rf"(?s)(?=(.{{{CHARACTERS}}}))"), F.lit(1))
    return F.array_distinct(F.transform(runs, lambda run: F.xxhash64(run)))


def _rows(docs: DataFrame) -> list[Column]:
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("_id"), *fingerprint(F.col("text"))]


def document_lines(docs: DataFrame) -> DataFrame:
    """Every line with a visible character: its document, place, normal form and 64-bit name."""
    # The hashes come first: beside the explode, Spark would hash the whole text for each of its lines.
    parts = docs.select(*_rows(docs), F.split(F.lower("text"), "\n").alias("_parts"))
    lines = parts.select("_id", "fp1", "fp2", F.posexplode("_parts").alias("_line", "raw"))
    # Every run of white space becomes one space; single spaces need no replacing.
    normal = F.trim(F.regexp_replace("raw", r"\s(?:\s+|(?<! ))", " "))
    return (lines.select(*_PLACE, normal.alias("normal")).filter("normal <> ''")
            .withColumn("id", F.xxhash64("normal")))


def _banded(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Number of shingles, sketches (a row of ``WORDS`` numbers each) and bands of consecutive lines."""
    for _, data, offsets in text_blocks(column, BLOCK):
        rows = len(offsets) - 1
        runs, line = character_runs(data, offsets, CHARACTERS)
        # Lines with shingles are numbered anew: a block has fewer than 2**(64 - HASH_BITS) of them.
        some = np.bincount(line, minlength=rows) > 0
        held, line = np.flatnonzero(some), (np.cumsum(some) - 1)[line]
        keys = np.sort(line.astype(np.uint64) << np.uint64(HASH_BITS) | runs >> np.uint64(64 - HASH_BITS))
        keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
        line, order = (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & np.uint64(2**HASH_BITS - 1)
        size = np.bincount(line, minlength=len(held))
        first = np.cumsum(size) - size

        n, sketch = np.zeros(rows, np.int32), np.zeros((rows, WORDS), np.int64)
        n[held] = size
        bit, word = np.uint64(1) << (order & np.uint64(63)), order >> np.uint64(6) & np.uint64(WORDS - 1)
        for w in range(WORDS if len(held) else 0):
            sketch[held, w] = np.bitwise_xor.reduceat(np.where(word == w, bit, np.uint64(0)), first).view(np.int64)

        arc = (order * np.uint64(BANDS) >> np.uint64(HASH_BITS)).astype(np.int64)
        in_arc = np.bincount(line * BANDS + arc, minlength=len(held) * BANDS).reshape(-1, BANDS)
        behind = np.cumsum(in_arc, axis=1) - in_arc
        least = [order[first[:, None] + (behind + i) % size[:, None]] for i in range(ROWS + 1)]
        band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), behind.shape)
        for h in least[:ROWS]:
            band = mix(band * MULTIPLIER + h)
        buckets = np.hstack([band, mix(band * MULTIPLIER + least[ROWS])]).view(np.int64)
        # Sizes of similar lines differ by a fifth at most, so those just over LONG meet shorter ones too.
        wanted = np.repeat(np.stack([size * SIMILARITY < LONG, size >= LONG], axis=1), BANDS, axis=1)
        ends = np.zeros(rows + 1, np.int32)
        ends[held + 1] = wanted.sum(axis=1)
        yield n, sketch, pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(buckets[wanted]))


def with_bands(lines: DataFrame) -> DataFrame:
    """``lines`` with ``n`` (shingles), ``sketch`` and ``buckets``, the MinHash bands of each line, in place of ``normal``.

    A line without shingles has no band.
    """
    schema = lines.drop("normal").schema
    kept = schema.names

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for n, sketch, buckets in _banded(batch.column("normal")):
                part = batch.slice(at, len(n))
                at += len(n)
                sketches = pa.StructArray.from_arrays([pa.array(n), *map(pa.array, sketch.T.copy())], ["n", *_WORDS])
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(n), sketches, buckets],
                                                 [*kept, "n", "sketch", "buckets"])

    words = ", ".join(f"{w}: bigint" for w in _WORDS)
    added = T.StructType.fromDDL(f"n int, sketch struct<n: int, {words}>, buckets array<bigint>")
    return lines.mapInArrow(banded, T.StructType([*schema, *added]))


def _maybe_similar(x: str, y: str) -> Column:
    """Whether two lines can be similar by their sketches; no similar pair is turned away."""
    a, b = F.col(f"{x}sketch"), F.col(f"{y}sketch")
    differ = reduce(Column.__add__, (F.bit_count(a[w].bitwiseXOR(b[w])) for w in _WORDS))
    sizes_fit = F.least(a["n"], b["n"]) >= SIMILARITY * F.greatest(a["n"], b["n"]) - 1e-6
    return sizes_fit & (differ * (1 + SIMILARITY) <= (1 - SIMILARITY) * (a["n"] + b["n"]) + 1e-6)


def similar_lines(lines: DataFrame, banded: DataFrame) -> DataFrame:
    """``id, component`` of all lines that are linked to another by ``SIMILARITY`` or more.

    ``lines`` holds ``id, normal`` and ``banded`` the ``id, n, sketch, buckets`` of each.
    """
    every = banded.select(F.explode("buckets").alias("bucket"), "id", "n", "sketch")
    shared = stored(every.groupBy("bucket").agg(F.min("id").alias("a"), F.max("id").alias("b")).filter("a < b").select("bucket"), "shared-buckets")
    postings = stored(every.join(narrow(shared), "bucket", "left_semi").distinct(), "line-postings")
    wanted = stored(postings.select("id", "n").distinct(), "candidate-lines")
    texts = stored(lookup_join(lines.select("id", "normal"), wanted, ["id"], "inner", NARROW_ROWS).dropDuplicates(["id"]), "candidate-texts")

    def compared(pairs: DataFrame) -> DataFrame:
        """``a, b, close`` of each pair."""
        side = lambda p: texts.select(F.col("id").alias(p), F.col("normal").alias(f"t{p}"), F.col("n").alias(f"n{p}"))
        both = pairs.join(side("a"), "a").join(side("b"), "b")
        sizes_fit = F.least("na", "nb") >= SIMILARITY * F.greatest("na", "nb")
        shared = F.size(F.array_intersect(shingles(F.col("ta")), shingles(F.col("tb"))))
        # shared / (na + nb - shared) >= SIMILARITY, with room for rounding
        close = shared * (1 + SIMILARITY) + 1e-6 >= SIMILARITY * (F.col("na") + F.col("nb"))
        return stored(both.select("a", "b", F.when(sizes_fit, close).otherwise(False).alias("close")), "line-pairs")

    # What an edited line has in common with its copies is in the original too, which so meets most of them.
    crowds = postings.groupBy("bucket").agg(F.count(F.lit(1)).alias("_n"))
    met = stored(postings.join(crowds, "bucket").groupBy("id").agg(F.sum("_n").alias("met")), "line-meetings")
    postings = stored(postings.drop("n").join(met, "id"), "ranked-postings")
    done, labelled = None, postings.withColumn("component", F.col("id"))
    for seed in range(STAR_ROUNDS):
        # One centre for each line and round, so a group costs a comparison per line, whatever its size.
        order = -F.col("met") if seed == 0 else F.xxhash64("id", F.lit(seed))
        pairs = (star_pairs(labelled, order, _maybe_similar).groupBy("a", "b").agg(F.count(F.lit(1)).alias("_n"))
                 .groupBy("b").agg(F.max_by("a", F.struct("_n", "a")).alias("a")))
        found = compared(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        done = done.unionByName(found) if done else found
        labelled = with_component(postings, components(done.filter("close")))
    rest = crossing_pairs(labelled, _maybe_similar).join(done, ["a", "b"], "left_anti")
    return components(done.unionByName(compared(rest)).filter("close"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``_id, fp1, fp2, lines``: by document, the places of lines of which an earlier one stays.

    The earliest line of a group is that of the smallest document id; of
    several texts under one id, hashes decide.
    """
    lines = document_lines(docs)
    # One pass over the texts gives places and bands; later steps read only the columns they need.
    banded = stored(with_bands(lines), "banded-lines")
    places, place = banded.select(*_PLACE, "id"), F.struct(*_PLACE)
    first = stored(places.groupBy("id").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")), "first-lines")
    grouped = with_component(first, similar_lines(lines, banded))
    # Only names with a later copy, or linked to another name, can lose a line.
    keepers = grouped.groupBy("component").agg(F.min("first").alias("keeper"), F.count(F.lit(1)).alias("names"))
    repeated = stored(grouped.join(keepers, "component").filter("n > 1 OR names > 1").select("id", "keeper"), "kept-lines")
    gone = lookup_join(places, repeated, ["id"], "inner").filter(place != F.col("keeper"))
    return gone.groupBy("_id", "fp1", "fp2").agg(F.collect_set("_line").alias("lines"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; all columns stay.

    Blank lines are no lines to compare and stay. A document that loses every
    line it had goes; one that had none (null or empty text) stays as it is.
    Rows that repeat an id and its text are one document and are treated
    alike. ``n_chars``, where present, follows the new text.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")
    repeated = finished(docs.sparkSession, lambda: repeated_lines(docs), "repeated-lines")
    joined = lookup_join(docs.select(row, *_rows(docs)), repeated, ["_id", "fp1", "fp2"])
    lost = F.coalesce("lines", F.array().cast("array<int>"))
    parts = F.split("_row.text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), lost)
    text = F.element_at(F.transform(F.array(parts), lambda p: F.array_join(F.transform(stay, lambda i: F.get(p, i)), "\n")), 1)
    changed = joined.withColumn("_text", F.when(F.col("lines").isNull(), F.col("_row.text")).otherwise(text))
    columns = {"text": F.col("_text"), "n_chars": F.when(F.col("lines").isNull(), F.col("_row.n_chars")).otherwise(
        F.length("_text")) if "n_chars" in docs.columns else None}
    return (changed.filter(F.col("lines").isNull() | F.col("_text").rlike(r"\S"))
            .select(*((columns[c] if c in columns else F.col(f"_row.`{c}`")).cast(docs.schema[c].dataType).alias(c)
                      for c in docs.columns)))
