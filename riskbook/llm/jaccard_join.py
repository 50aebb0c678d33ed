"""Link documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

A grouped prefix join. All shingles have one global order, rare ones first,
and two sets that are similar enough share a shingle within the first fifth
of each. Texts with equal sets are one class; classes with the same size and
the same prefix form a group, groups are paired by shared prefix shingles and
filtered by size and position, and only then are members compared in full.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.llm.linking import components, crossing_pairs, star_pairs, with_component
from riskbook.llm.storage import fingerprint, finished, lookup_join, narrow, scratch, stored
from riskbook.llm.wordhash import SPACED, mix, shingle_sets

WORDS = 5
PERCENT = 80
SLOT_BITS = 20
SLOT_PARTS = 64
LEADING = 8
STAR_ROUNDS = 2
_SETS = ("_row long, doc_id long, fp1 long, fp2 long, n long, set1 long, set2 long, prefix array<long>")


def shingle_popularity(texts: DataFrame) -> np.ndarray:
    """How common shingles are, as a rank for each of ``2**SLOT_BITS`` slots of the hash space.

    All texts are counted. The table has a fixed size, whatever the corpus;
    any order of shingles gives right results, a good one few candidates.
    """
    size = (1 << SLOT_BITS) // SLOT_PARTS

    def emit(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int32()),
                                           pa.array([zlib.compress(c.astype("<i8").tobytes(), 1) for c in counts.values()], pa.binary())],
                                          ["part", "counts"])

    def count(batches):
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            held = []
            for s in shingle_sets(batch["text"], SPACED, WORDS):
                held.append(s)
                if len(held) == 1000:
                    total += np.bincount(np.concatenate(held) >> np.uint64(64 - SLOT_BITS), minlength=len(total))
                    held = []
            if held:
                total += np.bincount(np.concatenate(held) >> np.uint64(64 - SLOT_BITS), minlength=len(total))
        if total.any():
            yield emit(dict(enumerate(total.reshape(SLOT_PARTS, size))))

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"], strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(zlib.decompress(counts.as_buffer()), "<i8")
        if total:
            yield emit(total)

    kind = "part int, counts binary"
    rows = texts.select("text").mapInArrow(count, kind).repartition(SLOT_PARTS, "part").mapInArrow(add, kind).toArrow()
    counts = np.zeros((SLOT_PARTS, size), np.int64)
    for part, c in zip(rows["part"].to_pylist(), rows["counts"].to_pylist(), strict=True):
        counts[part] = np.frombuffer(zlib.decompress(c), "<i8")
    return np.round(4 * np.log2(counts.ravel() + 1)).astype(np.uint8)


def shingle_prefixes(docs: DataFrame) -> DataFrame:
    """One row per document: size and name of its shingle set, and the set's prefix in the global order."""
    texts = docs.select(F.monotonically_increasing_id().alias("_row"), F.col("doc_id").cast("long").alias("doc_id"),
                        *fingerprint(F.col("text")), "text")
    rank = docs.sparkSession.sparkContext.broadcast(shingle_popularity(docs))

    def describe(batches):
        for batch in batches:
            sizes, first, second, prefixes = [], [], [], []
            for s in shingle_sets(batch["text"], SPACED, WORDS):
                n = len(s)
                order = np.argsort(rank.value[s >> np.uint64(64 - SLOT_BITS)], kind="stable")
                # A partner shares PERCENT of the set at least, so it misses no prefix of this length whole.
                prefixes.append(s[order[:n - -(-PERCENT * n // 100) + 1]].view(np.int64) if n else np.zeros(0, np.int64))
                sizes.append(n)
                first.append(np.sum(mix(s)).astype(np.uint64))
                second.append(np.bitwise_xor.reduce(mix(s ^ np.uint64(WORDS))) if n else np.uint64(0))
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["_row"], batch["doc_id"], batch["fp1"], batch["fp2"], pa.array(sizes, pa.int64()),
                 pa.array(np.array(first, np.uint64).view(np.int64)), pa.array(np.array(second, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(offsets, np.concatenate(prefixes or [np.zeros(0, np.int64)]))],
                [c.split()[0] for c in _SETS.split(", ")])

    return texts.mapInArrow(describe, _SETS)


def _near(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of classes whose prefixes share enough shingles for the whole sets to be similar enough.

    What the sets share lies in both prefixes, or behind the prefix that ends first in the global order.
    """
    pairs = stored(pairs, "candidate-pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "paired-classes")
    most = F.size(F.array_intersect("pa", "pb")) + F.greatest(F.col("na") - F.size("pa"), F.col("nb") - F.size("pb"))
    with scratch(classes.join(narrow(wanted), "id", "left_semi").select("id", "n", "prefix"), "paired-prefixes") as ends:
        side = lambda x: ends.select(F.col("id").alias(x), F.col("n").alias(f"n{x}"), F.col("prefix").alias(f"p{x}"))
        return stored(pairs.join(side("b"), "b").join(side("a"), "a")
                      .filter((100 + PERCENT) * most >= PERCENT * (F.col("na") + F.col("nb"))).select("a", "b"), "near-pairs")


def _linked(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of classes whose whole texts are similar enough."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
                    .join(classes.select("id", "fp1", "fp2"), "id"), "candidate-documents")
    found = (lookup_join(docs.select("text", *fingerprint(F.col("text"))), wanted, ["fp1", "fp2"], "inner")
             .select("id", "text").dropDuplicates(["id"]))

    def compare(batches):
        for batch in batches:
            sets = zip(*(shingle_sets(batch[c], SPACED, WORDS) for c in ("text_a", "text_b")), strict=True)
            keep = []
            for x, y in sets:
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with scratch(found, "candidate-texts") as texts:
        both = (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
                .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"))
        return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"), "document-links")


def _close(x: str, y: str) -> Column:
    """Whether two sets that share the shingle at the given places can be similar enough.

    They must share ``o = PERCENT / (100 + PERCENT) * (n + m)`` shingles, so one of
    them lies in the first ``n - o + 1`` places of one set and ``m - o + 1`` of the other.
    """
    n, m, i, j = (F.col(c) for c in (f"{x}n", f"{y}n", f"{x}place", f"{y}place"))
    needed, both = PERCENT * (n + m), 100 + PERCENT
    return ((100 * F.least(n, m) >= PERCENT * F.greatest(n, m))
            & (both * (n - i) >= needed) & (both * (m - j) >= needed))


def document_components(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`shingle_prefixes` without the prefix, and ``n, set1, set2, component_id, keeper`` of every shingle set.

    ``component_id`` is the smallest id among the documents reachable by
    links, and ``keeper`` the row that stands for them.
    """
    named = ["n", "set1", "set2"]
    with scratch(shingle_prefixes(docs), "shingle-prefixes") as described:
        rows = stored(described.drop("prefix"), "shingle-sets")
        classes = stored(rows.filter("n > 0").groupBy(*named).agg(
            F.min("_row").alias("id"), F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("copies")), "document-classes")
        again = stored(lookup_join(rows.select("_row", *named), stored(classes.filter("copies > 1").select(*named, "id"), "copied-sets"),
                                   named, "inner").filter("_row <> id").select("_row"), "further-copies")
        first = stored(described.filter("n > 0").join(narrow(again), "_row", "left_anti").select(
            F.col("_row").alias("id"), "n", "fp1", "fp2", "prefix", F.xxhash64("prefix").alias("p")), "class-prefixes")

    # Most similar texts meet the same centre under their rarest shingles: one comparison each and round.
    leading = first.select(F.explode(F.slice("prefix", 1, LEADING)).alias("bucket"), "id")
    links = None
    for seed in range(STAR_ROUNDS):
        apart = with_component(leading, components(links)) if links else leading.withColumn("component", F.col("id"))
        met = star_pairs(apart, seed).groupBy("a", "b").agg(F.count(F.lit(1)).alias("_n"))
        best = met.groupBy("b").agg(F.max_by("a", F.struct("_n", -F.col("a"))).alias("a"))
        found = _linked(_near(best, first), first, docs)
        links = links.unionByName(found) if links else found

    # What is left are groups of equal size and prefix, split by component, that meet other components.
    members = stored(with_component(first.select("id", "n", "p"), components(links)), "members")
    groups = members.groupBy("n", "p", "component").agg(F.min("id").alias("id"))
    group_of = stored(members.join(groups.withColumnRenamed("id", "g"), ["n", "p", "component"])
                      .select("g", "id", "component"), "group-members")
    # Most classes are groups and components of their own; only the others need a lookup.
    known = stored(group_of.filter("g <> id OR component <> id"), "joined-classes")
    postings = (first.select("id", "n", "prefix").join(narrow(known), "id", "left").filter("g IS NULL OR g = id")
                .select("id", "n", F.coalesce("component", "id").alias("component"),
                        F.posexplode("prefix").alias("place", "bucket")))
    pairs = _near(crossing_pairs(postings, _close), first)
    expanded = stored(pairs.join(group_of.select(F.col("g").alias("a"), F.col("id").alias("x")), "a")
                      .join(group_of.select(F.col("g").alias("b"), F.col("id").alias("y")), "b")
                      .select(F.col("x").alias("a"), F.col("y").alias("b")), "document-pairs")
    labels = components(links.unionByName(_linked(expanded, first, docs)))

    labelled = with_component(classes, labels)
    whole = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"), F.sum("copies").alias("documents"),
                                              F.min("id").alias("keeper"))
    return rows, stored(labelled.join(whole, "component").filter("documents > 1")
                        .select(*named, "component_id", "keeper", "documents"), "document-components")


def similarity_report(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, documents`` (size of its component).

    Null and blank texts have no shingles and link with nothing, not even
    each other; texts of one to four words have their whole sequence as the
    only shingle. A component in which no document has an id has none either.
    """
    def report() -> DataFrame:
        rows, sets = document_components(docs)
        return lookup_join(rows.select("doc_id", "n", "set1", "set2"), sets, ["n", "set1", "set2"]).select(
            "doc_id", F.col("n").alias("n_shingles"),
            F.when(F.col("documents").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
            F.coalesce("documents", F.lit(1)).alias("documents"))

    return finished(docs.sparkSession, report, "similar-documents")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs``, with all columns, reduced to one row of each component; rows without shingles stay."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("_id")
    names = ["_id", "fp1", "fp2"]

    def judged() -> DataFrame:
        rows, sets = document_components(docs)
        grouped = lookup_join(rows, sets, ["n", "set1", "set2"], "inner")
        # Rows that repeat an id and its text share a name; if they are kept, one of them is.
        return (grouped.select(key, "fp1", "fp2", (F.col("_row") == F.col("keeper")).alias("_keep"))
                .groupBy(*names).agg(F.max("_keep").alias("_keep"), F.count(F.lit(1)).alias("_n")))

    verdicts = finished(docs.sparkSession, judged, "document-verdicts")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")
    found = lookup_join(docs.select(row, key, *fingerprint(F.col("text"))), verdicts, names)
    single = found.filter("_keep IS NULL OR (_keep AND _n = 1)")
    repeated = found.filter("_keep AND _n > 1").dropDuplicates(names)
    return single.unionByName(repeated).select("_row.*")
