"""Connected components of similar items, without listing all pairs of a group.

Items that share a bucket are candidates. First every item is
compared only with one centre of each of its buckets, which joins tight
groups of any size with few comparisons per item. After that, a bucket matters only if it
still holds items of several components, and only pairs across components
are compared there. All links between different components are thus found.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.llm.storage import narrow, stored


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` of every item in ``edges`` (``a, b``); a component is named by its smallest id.

    Distributed union-find: each round hooks every item to its smallest
    neighbour, follows the hooks to their roots by doubling, and goes on with
    the edges that are left between roots.
    """
    pair = (F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    left = stored(edges.filter("a <> b").select(*pair).distinct(), "edges")
    labels = stored(left.select(F.explode(F.array("a", "b")).alias("id")).distinct()
                    .select("id", F.col("id").alias("component")), "components")
    while not left.isEmpty():
        hooks = stored(left.groupBy("a").agg(F.min("b").alias("root")), "hooks")
        while True:
            further = hooks.select(F.col("a").alias("root"), F.col("root").alias("_next"))
            moved = stored(hooks.join(further, "root", "left").select(
                "a", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "hooks")
            hooks = moved.select("a", "root")
            if moved.filter("_moved").isEmpty():
                break

        def rooted(df: DataFrame, column: str, hooks: DataFrame = hooks) -> DataFrame:
            found = hooks.select(F.col("a").alias(column), F.col("root").alias("_root"))
            return df.join(found, column, "left").withColumn(column, F.coalesce("_root", column)).drop("_root")

        labels = stored(rooted(labels, "component"), "components")
        left = stored(rooted(rooted(left, "a"), "b").filter("a <> b").select(*pair).distinct(), "edges")
    return labels


def star_pairs(postings: DataFrame, order: Column | int = 0, close: Callable[[str, str], Column] | None = None) -> DataFrame:
    """Items of ``postings`` (``bucket, id, component``) with the centre of each of their buckets.

    The centre is the item that comes first in ``order``, by default one drawn
    at random, for which a number is the seed. Items that are in its component
    already are left out. ``close`` says which pairs can link, as in :func:`crossing_pairs`.
    """
    if isinstance(order, int):
        order = F.xxhash64("id", F.lit(order))
    item = F.struct(order.alias("_order"), "id", *(c for c in postings.columns if c not in ("bucket", "id")))
    centres = (postings.groupBy("bucket").agg(F.min(item).alias("_c"), F.min("component").alias("_first"),
                                              F.max("component").alias("_last"))
               .filter("_first < _last").select("bucket", *(F.col(f"_c.{c}").alias(f"x_{c}") for c in postings.columns if c != "bucket")))
    pairs = postings.select("bucket", *(F.col(c).alias(f"y_{c}") for c in postings.columns if c != "bucket")).join(centres, "bucket")
    pairs = pairs.filter("x_component <> y_component")
    if close:
        pairs = pairs.filter(close("x_", "y_"))
    return pairs.select(F.col("x_id").alias("a"), F.col("y_id").alias("b"))


def with_component(items: DataFrame, labels: DataFrame) -> DataFrame:
    """``items`` with the ``component`` of their ``id``: their own id if they have no link."""
    return items.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))


def crossing_pairs(postings: DataFrame, close: Callable[[str, str], Column] | None = None) -> DataFrame:
    """Pairs ``a < b`` of items that share a bucket but not a component.

    ``postings`` holds ``bucket, id, component`` and whatever columns
    ``close`` needs: given two column prefixes, it says which pairs can link.
    """
    contested = stored(postings.groupBy("bucket").agg(F.min("component").alias("_main"), F.max("component").alias("_last"))
                       .filter("_main < _last").drop("_last"), "contested-buckets")
    some = stored(postings.join(narrow(contested), "bucket"), "contested-postings")
    side = lambda p: [F.col(c).alias(p + c) for c in postings.columns if c != "bucket"]
    others = some.filter("component <> _main").select("bucket", *side("x_"))
    pairs = others.join(some.select("bucket", *side("y_")), "bucket").filter("x_component <> y_component")
    if close:
        pairs = pairs.filter(close("x_", "y_"))
    return pairs.select(F.least("x_id", "y_id").alias("a"), F.greatest("x_id", "y_id").alias("b")).distinct()
