"""Placement of documents by a hierarchical weighted hash tree.

The tree has regions, racks and shards. A document descends it: at each
level every child draws ``-ln(u) / weight``, with ``u`` a hash of the
document id and the child's name, and the lowest draw wins. A child's draw
depends on nothing but its own name and weight, so a change of weights moves
documents only into or out of the subtrees whose weights changed. A shard
added as a region of its own therefore takes documents only into itself.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbook.llm.storage import stored

SHARDS_PER_RACK = 2
RACKS_PER_REGION = 2


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree with the names of its ancestors."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def balanced_tree(n_shards: int) -> list[Shard]:
    """Shards 0 to ``n_shards - 1`` in full racks and regions; the rest get a region each."""
    per_region = SHARDS_PER_RACK * RACKS_PER_REGION
    full = n_shards - n_shards % per_region
    tree = [Shard(f"region-{i // per_region}", f"rack-{i // SHARDS_PER_RACK}", i) for i in range(full)]
    return tree + [Shard(f"region-of-{i}", f"rack-of-{i}", i) for i in range(full, n_shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """``tree`` and one more shard, in a region of its own."""
    new = max((s.shard for s in tree), default=-1) + 1
    return [*tree, Shard(f"region-of-{new}", f"rack-of-{new}", new, weight)]


def reweighted(tree: list[Shard], weights: dict[int, float]) -> list[Shard]:
    """``tree`` with other weights for the given shards."""
    return [replace(s, weight=weights.get(s.shard, s.weight)) for s in tree]


def _draw(key: Column, level: str, name: object, weight: float) -> Column:
    h = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{level}/{name}")), 11)
    u = (h + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(u) / F.lit(weight)


def shard_of(key: Column, tree: list[Shard], levels: tuple[str, ...] = ("region", "rack", "shard")) -> Column:
    """The shard that ``key`` descends to; null keys are placed like any other key."""
    level, below = levels[0], levels[1:]
    children = defaultdict(list)
    for s in tree:
        if s.weight > 0:
            children[getattr(s, level)].append(s)
    if not children:
        raise ValueError("the tree holds no shard with a positive weight")
    into = {name: shard_of(key, own, below) if below else F.lit(name) for name, own in children.items()}
    if len(children) == 1:
        return next(iter(into.values()))
    draws = F.array(*(F.struct(_draw(key, level, name, sum(s.weight for s in own)).alias("d"), F.lit(i).alias("i"))
                      for i, (name, own) in enumerate(children.items())))
    chosen = F.array_min(draws)["i"]
    result = None
    for i, name in enumerate(children):
        result = F.when(chosen == i, into[name]) if result is None else result.when(chosen == i, into[name])
    return result


def sharded(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """One row per document: its shard, its gapless place there, and its shard once one more is added.

    ``docs`` needs ``doc_id`` and ``text``. ``size`` is the text's UTF-8
    length plus 1; null texts count as empty. Rows that repeat a ``doc_id``,
    or have none, share a shard and get places of their own.
    """
    tree = balanced_tree(n_shards)
    key, text = F.col("doc_id").cast("string"), F.coalesce("text", F.lit(""))
    placed = stored(docs.select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(key, tree).alias("shard"), shard_of(key, with_new_region(tree)).alias("grown_shard"),
        F.monotonically_increasing_id().alias("_row")), "placed-documents")
    # Places are counted within each input task first, so no shard is ranked as a whole.
    placed = placed.withColumn("_task", F.shiftrightunsigned("_row", 33))
    counts = placed.groupBy("shard", "_task").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    local = F.row_number().over(Window.partitionBy("shard", "_task").orderBy("_row"))
    return (placed.withColumn("_local", local).join(starts, ["shard", "_task"])
            .select("doc_id", "size", "text_crc32", "law", "shard",
                    (F.col("_start") + F.col("_local") - 1).alias("slot"), "grown_shard"))
