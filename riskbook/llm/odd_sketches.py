"""Near-duplicate documents by odd sketches.

Two documents are linked when their sets of four-word shingles have a Jaccard
similarity of 0.8 or more. Every set gets 640 MinHash values. Bands of
the first ones bring candidates together: a pair at the threshold shares one
of the 30 bands of five with a probability of 0.99999. All values are folded
into a bitmap that keeps the parity of how often each bit was hit. What two
sets have in common cancels out in the exclusive or of their bitmaps, so the
bits left over tell how far apart they are, closely where it matters. Only
candidates that pass this test are compared in full. Documents that are still
in doubt after a few rounds get a sketch four times as wide, which tells
apart similarities a few hundredths from the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.llm.linking import components, crossing_pairs, star_pairs, with_component
from riskbook.llm.storage import fingerprint, lookup_join, narrow, scratch, stored
from riskbook.llm.wordhash import SPACED, mix, shingle_sets

WORDS = 4
PERCENT = 80
BANDS = 30
ROWS = 5
STAR_ROUNDS = 4
DEVIATIONS = 4.5
_BLOCK = 128  # shingles hashed at a time, so that their values stay in the processor's cache
_SETS = "_row long, doc_id long, fp1 long, fp2 long, n long, set1 long, set2 long, sketch array<long>, bands array<long>"


@dataclass(frozen=True)
class SketchSize:
    """MinHash values of a sketch and bits of its bitmap."""

    samples: int
    bits: int

    def most_odd_bits(self, similarity: float = PERCENT / 100) -> int:
        """The odd bits that a pair of this similarity hardly ever exceeds, ``DEVIATIONS`` standard deviations up."""
        apart = 2 * self.samples * (1 - similarity)
        odd = (1 - (1 - 2 / self.bits) ** apart) / 2
        # The samples that differ vary, and so do the bits that they hit.
        spread = self.bits * odd * (1 - odd) + (1 - 2 * odd) ** 2 * 4 * self.samples * similarity * (1 - similarity)
        return int(self.bits * odd + DEVIATIONS * spread ** 0.5)


QUICK = SketchSize(640, 1024)
FINE = SketchSize(2560, 4096)


class OddSketch:
    """MinHash values of shingle sets, their bands and their parity bitmap."""

    def __init__(self, size: SketchSize = QUICK, seed: int = 13):
        self.size, rng = size, np.random.default_rng(seed)
        self.factor = (rng.integers(0, 2**31, size.samples, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
        self.shift = rng.integers(0, 2**32, size.samples, dtype=np.uint32)
        self.sample = mix(np.arange(1, size.samples + 1, dtype=np.uint64))
        self.band = mix(np.arange(1, BANDS + 1, dtype=np.uint64))

    def samples(self, shingles: np.ndarray) -> np.ndarray:
        """The least value of each hash over a set that is not empty."""
        short, least = (shingles >> np.uint64(32)).astype(np.uint32)[:, None], np.full(self.size.samples, 2**32 - 1, np.uint32)
        for at in range(0, len(short), _BLOCK):
            values = short[at:at + _BLOCK] * self.factor
            values += self.shift
            np.minimum(least, values.min(0), out=least)
        return least

    def __call__(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bitmap as 64-bit words, and the bands."""
        least = self.samples(shingles).astype(np.uint64)
        hit = mix(least ^ self.sample) >> np.uint64(64 - (self.size.bits - 1).bit_length())
        odd = (np.bincount(hit.astype(np.int64), minlength=self.size.bits) & 1).astype(np.uint8)
        bands = self.band.copy()
        for row in least[:BANDS * ROWS].reshape(ROWS, BANDS):
            bands = mix(bands ^ row)
        return np.packbits(odd).view(np.int64), bands.view(np.int64)


def sketched(docs: DataFrame) -> DataFrame:
    """One row per document: size and name of its shingle set, bitmap and bands (both empty without shingles)."""
    texts = docs.select(F.monotonically_increasing_id().alias("_row"), F.col("doc_id").cast("long").alias("doc_id"),
                        *fingerprint(F.col("text")), "text")

    def describe(batches):
        sketch, none = OddSketch(), np.zeros(0, np.int64)
        for batch in batches:
            sizes, names, found = [], [], []
            for s in shingle_sets(batch["text"], SPACED, WORDS):
                sizes.append(len(s))
                names.append((np.sum(mix(s), dtype=np.uint64), np.bitwise_xor.reduce(mix(s ^ np.uint64(WORDS)), initial=np.uint64(0))))
                found.append(sketch(s) if len(s) else (none, none))
            names = np.array(names, np.uint64).reshape(-1, 2).view(np.int64)
            lists = [pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(x) for x in part])]).astype(np.int32), np.concatenate([none, *part]))
                     for part in ([f[0] for f in found], [f[1] for f in found])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("_row", "doc_id", "fp1", "fp2")), pa.array(sizes, pa.int64()),
                                              pa.array(names[:, 0]), pa.array(names[:, 1]), *lists], [c.split()[0] for c in _SETS.split(", ")])

    return texts.mapInArrow(describe, _SETS)


def odd_bits(a: str, b: str) -> Column:
    """The bits that two bitmaps do not have in common."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)


def _words(sketch: str, size: SketchSize) -> list[Column]:
    """A bitmap as a column for each of its words, which keeps :func:`_maybe_alike` short enough to be compiled."""
    return [F.get(sketch, F.lit(i)).alias(f"{sketch}{i}") for i in range(size.bits // 64)]


def _maybe_alike(a: str, b: str, size: SketchSize) -> Column:
    """Whether two bitmaps, given by the start of their columns' names, leave few enough odd bits."""
    words = (F.bit_count(F.col(f"{a}{i}").bitwiseXOR(F.col(f"{b}{i}"))) for i in range(size.bits // 64))
    return reduce(Column.__add__, words) <= size.most_odd_bits()


def fine_sketches(ids: DataFrame, first: DataFrame, docs: DataFrame) -> DataFrame:
    """``id, fine``: the wider bitmap of the documents ``ids``."""
    def describe(batches):
        sketch = OddSketch(FINE)
        for batch in batches:
            bits = [sketch(s)[0] for s in shingle_sets(batch["text"], SPACED, WORDS)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(
                np.arange(len(bits) + 1, dtype=np.int32) * (FINE.bits // 64), np.concatenate([np.zeros(0, np.int64), *bits]))], ["id", "fine"])

    return stored(_texts(ids, first, docs).mapInArrow(describe, "id long, fine array<long>"), "fine-sketches")


def _texts(ids: DataFrame, first: DataFrame, docs: DataFrame) -> DataFrame:
    """``id, text`` of the documents ``ids``."""
    wanted = stored(ids.join(first.select("id", "fp1", "fp2"), "id"), "wanted-documents")
    return (lookup_join(docs.select("text", *fingerprint(F.col("text"))), wanted, ["fp1", "fp2"], "inner")
            .select("id", "text").dropDuplicates(["id"]))


def _confirmed(pairs: DataFrame, first: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose whole shingle sets are similar enough."""
    pairs = stored(pairs, "alike-pairs")
    found = _texts(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), first, docs)

    def compare(batches):
        for batch in batches:
            sets = zip(*(shingle_sets(batch[c], SPACED, WORDS) for c in ("text_a", "text_b")), strict=True)
            shared = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in sets]
            yield batch.select(["a", "b"]).filter(pa.array([100 * both >= PERCENT * (n - both) for both, n in shared], pa.bool_()))

    with scratch(found, "alike-texts") as texts:
        side = lambda x: texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}"))
        both = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b")
        return stored(both.mapInArrow(compare, "a long, b long"), "near-duplicate-links")


def duplicate_groups(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``doc_id, n, set1, set2`` of every document, and ``n, set1, set2, component_id`` of every shingle set with a link or a copy."""
    named = ["n", "set1", "set2"]
    with scratch(sketched(docs), "sketches") as every:
        rows = stored(every.select("_row", "doc_id", *named), "shingle-sets")
        classes = stored(rows.filter("n > 0").groupBy(*named).agg(
            F.min("_row").alias("id"), F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("copies")), "distinct-sets")
        first = stored(every.join(classes.select(F.col("id").alias("_row")), "_row", "left_semi")
                       .select(F.col("_row").alias("id"), "fp1", "fp2", "sketch", "bands"), "distinct-sketches")

    every_band = first.select(F.explode("bands").alias("bucket"), "id")
    shared = stored(every_band.groupBy("bucket").agg(F.min("id").alias("a"), F.max("id").alias("b")).filter("a < b").select("bucket"), "shared-bands")
    postings = stored(every_band.join(narrow(shared), "bucket", "left_semi"), "band-postings")
    sketch = lambda x: first.select(F.col("id").alias(x), F.col("sketch").alias(f"sketch_{x}"))

    # A group of any size closes in a few rounds, in which each member meets one centre.
    links = None
    for seed in range(STAR_ROUNDS):
        apart = with_component(postings, components(links)) if links else postings.withColumn("component", F.col("id"))
        met = star_pairs(apart, seed).groupBy("a", "b").agg(F.count(F.lit(1)).alias("_n"))
        best = met.groupBy("b").agg(F.max_by("a", F.struct("_n", -F.col("a"))).alias("a"))
        alike = (best.join(sketch("b"), "b").join(sketch("a"), "a")
                 .filter(odd_bits("sketch_a", "sketch_b") <= QUICK.most_odd_bits()).select("a", "b"))
        found = _confirmed(alike, first, docs)
        links = links.unionByName(found) if links else found

    # What is in doubt now shares a band with other components. Everyone's most similar partner goes first.
    apart = stored(with_component(postings, components(links)), "parted-postings")
    mixed = (apart.groupBy("bucket").agg(F.min("component").alias("_first"), F.max("component").alias("_last"))
             .filter("_first < _last").select("bucket"))
    doubtful = stored(apart.join(mixed, "bucket", "left_semi"), "doubtful-postings")
    fine = fine_sketches(doubtful.select("id").distinct(), first, docs)
    alike = lambda x, y: _maybe_alike(f"{x}sketch", f"{y}sketch", QUICK) & _maybe_alike(f"{x}fine", f"{y}fine", FINE)
    words = fine.join(first.select("id", "sketch"), "id").select("id", *_words("sketch", QUICK), *_words("fine", FINE))
    crossing = stored(crossing_pairs(doubtful.join(words, "id"), alike), "crossing-pairs")
    side = lambda x: fine.select(F.col("id").alias(x), F.col("fine").alias(f"fine_{x}"))
    apart_by = crossing.join(side("b"), "b").join(side("a"), "a").select("a", "b", odd_bits("fine_a", "fine_b").alias("odd"))
    nearest = (apart_by.select(F.explode(F.array(F.struct("a", "b", "odd"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "odd"))).alias("p"))
               .groupBy("p.a").agg(F.min(F.struct("p.odd", "p.b")).alias("p")).select(F.least("a", "p.b").alias("a"), F.greatest("a", "p.b").alias("b")))
    links = links.unionByName(_confirmed(nearest.distinct(), first, docs))
    labels = components(links)
    named_by = lambda x: labels.select(F.col("id").alias(x), F.col("component").alias(f"_{x}"))
    left = crossing.join(named_by("a"), "a", "left").join(named_by("b"), "b", "left").filter("coalesce(_a, a) <> coalesce(_b, b)").select("a", "b")
    labels = components(links.unionByName(_confirmed(left, first, docs)))

    labelled = with_component(classes, labels)
    whole = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"), F.sum("copies").alias("documents"))
    return rows, stored(labelled.join(whole, "component").filter("documents > 1").select(*named, "component_id"), "duplicate-groups")


def duplicate_report(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id reachable by links, and the document
    that has it is kept. Null and blank texts have no shingles and link with
    nothing; texts of one to three words have their whole sequence as the only
    shingle. Rows without an id can link others, but are kept only if nothing
    with an id is reachable. An empty table gives no rows.
    """
    rows, groups = duplicate_groups(docs)
    found = lookup_join(rows.drop("_row"), groups.withColumn("_grouped", F.lit(True)), ["n", "set1", "set2"])
    component = F.when(F.col("_grouped"), F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"))
