"""Nested index lists of the product master, resolved to their leaf products.

Every product typed exactly ``INDEX`` lists constituents by id. A
constituent may itself be an index, so lists nest, and nothing prevents a
list from naming an index that (directly or not) names the first one.
Reachability is therefore computed as a set, one join per level, stopping
when a level finds no new (index, product) pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.functions.parsing import integer_token
from riskbook.operators.instruments import INDEX
from riskbook.operators.iteration import materialize
from riskbook.operators.skew import HotKeySplit, fanout_join, join_spreading_wide_keys


def index_list_edges(products: DataFrame) -> DataFrame:
    """Distinct edges from each ``INDEX`` product to every product its list names.

    Columns: ``src`` (the index id), ``dst`` (the named product id),
    ``dst_is_index``, ``dst_type``.
    """
    pieces = (products.filter((F.col("type") == F.lit(INDEX)) & F.col("elements").isNotNull())
              .select(F.col("id").alias("src"),
                      F.explode(F.split("elements", ",", -1)).alias("piece")))
    tokens = pieces.select("src", integer_token(F.col("piece")).alias("dst"))
    targets = products.select(F.col("id").alias("dst"), F.col("type").alias("dst_type"))
    return (tokens.filter(F.col("dst").isNotNull()).distinct()
            .join(targets, "dst", "inner")
            .select("src", "dst", "dst_type",
                    F.coalesce(F.col("dst_type") == F.lit(INDEX), F.lit(False)).alias("dst_is_index")))


def _pair_stats(pairs: DataFrame) -> tuple[int, int]:
    """Number of ``(src, dst)`` pairs, and the widest fan-out of a self-join
    through one index: pairs ending there times pairs starting there."""
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    ends = pairs.select(F.col("dst").alias("_v"), one.alias("_in"), zero.alias("_out"))
    starts = pairs.select(F.col("src").alias("_v"), zero.alias("_in"), one.alias("_out"))
    row = (ends.unionByName(starts).groupBy("_v")
           .agg(F.sum("_in").alias("_in"), F.sum("_out").alias("_out"))
           .agg(F.coalesce(F.sum("_in"), F.lit(0)).alias("n"),
                F.coalesce(F.max(F.col("_in") * F.col("_out")), F.lit(0)).alias("widest"))
           .first())
    return row["n"], row["widest"]


def index_leaf_constituents(products: DataFrame,
                            split: HotKeySplit = HotKeySplit()) -> DataFrame:
    """Distinct non-index products each index reaches through nested lists.

    Columns: ``index_id, leaf_id, leaf_type``. Repeats, several paths and
    cycles change nothing.

    Lists can chain many levels deep, so reachability between indexes is
    closed by path doubling: each round joins the known index-to-index
    pairs with themselves, doubling the path length covered, and the walk
    ends when a round adds no pair (about log2 of the longest chain rounds).
    Leaf products are attached once at the end, from each index and from
    every index it reaches. A broad index reached from many indexes makes
    these joins fan out from small inputs; a join whose widest key would
    emit ``split.min_rows`` rows or more spreads it over tasks
    (:func:`riskbook.operators.skew.join_spreading_wide_keys`).
    """
    edges = materialize(index_list_edges(products))
    closure = materialize(edges.filter("dst_is_index").select("src", "dst").distinct())
    size, widest = _pair_stats(closure)
    while size:
        head = closure.select("src", F.col("dst").alias("_via"))
        tail = closure.select(F.col("src").alias("_via"), F.col("dst").alias("_to"))
        if widest >= split.min_rows:
            joined = fanout_join(head, tail, ["_via"], split)
        else:
            joined = head.join(tail, "_via", "inner")
        grown = materialize(closure.unionByName(joined.select("src", F.col("_to").alias("dst")))
                            .distinct())
        new_size, widest = _pair_stats(grown)
        closure = grown
        if new_size == size:
            break
        size = new_size
    itself = edges.select("src", F.col("src").alias("dst")).distinct()
    starts = closure.unionByName(itself).select(F.col("src").alias("index_id"),
                                                F.col("dst").alias("_via"))
    leaves = edges.filter(~F.col("dst_is_index")).select(
        F.col("src").alias("_via"), F.col("dst").alias("leaf_id"), F.col("dst_type").alias("leaf_type"))
    return (join_spreading_wide_keys(starts, leaves, ["_via"], split)
            .select("index_id", "leaf_id", "leaf_type").distinct())
