"""Exposure of deals on index products to the leaf shares of the index.

An index is delivered twice: as a product (``products.id``, whose deals
are booked on it) and as a node of the composition graph (a code such as
``IX00000042``). The key table ``index_nodes`` (``product_id, node``) links
the two.

Given that key, each deal on an index is looked through the composition
down to its leaf shares: one row per deal and leaf, carrying the leaf's
effective weight and the deal's size and parsed notional multiplied by it.

Plan, for scale:

* only the linked nodes are looked through (a seeded walk), not the whole
  graph;
* the per-product leaf table (products x leaves, independent of the number
  of deals) is built before the deals are touched, so the deals are
  shuffled once, by ``product_id``;
* re-sent deal copies are identical rows and are folded first, so a deal
  is exposed once;
* a hot index (many deals, thousands of leaves) makes one join key emit
  deals x leaves rows. Adaptive execution cannot see that skew, since the
  inputs of that key are small; so products whose deal count times leaf
  count is large are spread explicitly
  (:func:`riskbook.operators.skew.fanout_join`). The book-level roll-up
  :func:`share_exposure_by_share` instead sums notionals per product
  before the join, so its shuffle carries one row per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.functions.parsing import decimal_amount, integer_token
from riskbook.operators import composition as comp
from riskbook.operators.instruments import index_products
from riskbook.operators.iteration import materialize
from riskbook.operators.sensitivities import delta_rows
from riskbook.operators.skew import HotKeySplit, fanout_join


def linked_index_nodes(products: DataFrame, index_nodes: DataFrame) -> DataFrame:
    """``product_id, node`` pairs whose product is an ``INDEX`` product, each pair once."""
    ids = index_products(products).select(F.col("id").alias("product_id"))
    return index_nodes.select("product_id", "node").distinct().join(ids, "product_id", "left_semi")


def product_leaf_weights(products: DataFrame, index_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Effective leaf weights of every linked index product.

    Columns ``product_id, node, share, share_type, weight``. The walk is
    seeded with the linked nodes only (weight 1); a node that holds nothing
    gives no rows.
    """
    links = linked_index_nodes(products, index_nodes)
    seeds = (links.select(F.col("node").alias("underlying")).distinct()
             .withColumn("weight", F.lit(1.0)))
    look = comp.look_through_seeded(edges, seeds)
    return links.join(look.withColumnRenamed("underlying", "node"), "node", "inner").select(
        "product_id", "node", "share", "share_type", "weight")


def index_deal_share_exposure(deals: DataFrame, products: DataFrame, index_nodes: DataFrame,
                              edges: DataFrame,
                              split: HotKeySplit = HotKeySplit()) -> DataFrame:
    """Each deal on an index, once per leaf share reached through the composition.

    Columns ``deal_id, product_id, node, share, share_type, weight, size,
    amount, share_size, exposure``: ``amount`` is the parsed notional
    (``decimal(18,2)``, null when unreadable), ``share_size`` is
    ``size * weight`` and ``exposure`` is ``amount * weight``. Deals on
    products that are not indexes, or have no linked node, give no rows.
    """
    leaves = product_leaf_weights(products, index_nodes, edges)
    # Amounts are parsed once per deal, before the join multiplies the rows.
    unique = deals.select(F.col("id").alias("deal_id"), "product_id", "size", "amount").distinct()
    valued = unique.withColumn("amount", decimal_amount(F.col("amount")))
    weight = F.col("weight")
    return (fanout_join(valued, leaves, ["product_id"], split)
            .select("deal_id", "product_id", "node", "share", "share_type", "weight", "size",
                    "amount", (F.col("size").cast("double") * weight).alias("share_size"),
                    (F.col("amount").cast("double") * weight).alias("exposure")))


def share_exposure_by_share(deals: DataFrame, products: DataFrame, index_nodes: DataFrame,
                            edges: DataFrame) -> DataFrame:
    """Book-level exposure per leaf share, summed over all deals on indexes.

    Exposure is linear in the notional, so deals are first summed per
    product (re-sent copies folded, partial sums map-side) and only the
    per-product totals meet the leaf weights: the join carries one row per
    product, however many deals a hot index has. Unreadable amounts are
    left out of the notional. Columns ``share, n_products,
    notional_exposure, size_exposure``.
    """
    leaves = product_leaf_weights(products, index_nodes, edges)
    unique = deals.select("id", "product_id", "size", "amount").distinct()
    per_product = unique.groupBy("product_id").agg(
        F.sum(decimal_amount(F.col("amount"))).alias("_notional"), F.sum("size").alias("_size"))
    weight = F.col("weight")
    return (per_product.join(leaves, "product_id", "inner")
            .groupBy("share")
            .agg(F.countDistinct("product_id").alias("n_products"),
                 F.sum(F.col("_notional").cast("double") * weight).alias("notional_exposure"),
                 F.sum(F.col("_size").cast("double") * weight).alias("size_exposure")))


def index_product_nodes(products: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Every index product with its composition node: ``product_id, product_name, node``.

    ``nodes`` is the key ``product_id, node``. A code without constituents in
    ``edges`` gives a null node, like a product that the key lacks.
    """
    linked = nodes.join(comp.distinct_underlyings(edges).withColumnRenamed("underlying", "node"), "node", "left_semi")
    return (index_products(products).select(F.col("id").alias("product_id"), "product_name")
            .join(linked, "product_id", "left").select("product_id", "product_name", "node"))


def node_deltas(trades: DataFrame, products: DataFrame, nodes: DataFrame) -> DataFrame:
    """Finite deltas summed per composition node and currency: ``node, currency, amount``.

    A derivative counts on its underlying. Amounts are summed per product
    first, so no join carries the rows of a hot trade or product. Products
    that ``nodes`` does not place share the null node.
    """
    finite = delta_rows(trades).filter(F.abs("amount") < F.lit(float("inf")))
    parts = finite.groupBy("productid", "currency").agg(F.sum("amount").alias("amount"))
    master = products.select(F.col("id").alias("productid"), "ul_id")
    owner = F.coalesce("ul_id", "productid").alias("product_id")
    return (parts.join(master, "productid", "left").select(owner, "currency", "amount")
            .join(nodes, "product_id", "left")
            .groupBy("node", "currency").agg(F.sum("amount").alias("amount")))


def share_deltas(deltas: DataFrame, look: DataFrame) -> DataFrame:
    """``share, currency, delta``: the rows of :func:`node_deltas` taken to leaf shares.

    ``look`` is the look-through of the composition. A node that it does not
    hold has no constituents and is a share itself.
    """
    leaves = look.select(F.col("underlying").alias("node"), "share", "weight")
    return (deltas.join(leaves, "node", "left")
            .groupBy(F.coalesce("share", "node").alias("share"), "currency")
            .agg(F.sum(F.col("amount") * F.coalesce("weight", F.lit(1.0))).alias("delta")))


def share_delta_changes(deltas: DataFrame, before: DataFrame, after: DataFrame, least: float = 1.0) -> DataFrame:
    """How far the net delta of each share moves between two look-throughs: ``share, currency, delta_change``.

    ``deltas`` are the rows of :func:`node_deltas`; amounts without a node are
    left out. Only moves of more than ``least`` are returned. Both sides are
    summed in one aggregation, so no join has to match their null currencies.
    """
    placed = materialize(deltas.filter("node IS NOT NULL"))
    sides = (share_deltas(placed, before).withColumn("_later", F.lit(False))
             .unionByName(share_deltas(placed, after).withColumn("_later", F.lit(True))))
    total = lambda later: F.coalesce(F.sum(F.when(F.col("_later") == later, F.col("delta"))), F.lit(0.0))
    return (sides.groupBy("share", "currency").agg((total(True) - total(False)).alias("delta_change"))
            .filter(F.abs("delta_change") > least))


def index_source_differences(products: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Constituents that an index has in only one of its two sources: ``index_id, node, source``.

    The list of an index product names products, which ``nodes`` takes to
    codes; the composition holds codes. Both are compared one level deep, for
    indexes whose node holds something there. List pieces that name nothing, or
    a product without a node, are left out.
    """
    indexes = (index_products(products).select(F.col("id").alias("product_id"), "elements").join(nodes, "product_id")
               .join(comp.distinct_underlyings(edges).withColumnRenamed("underlying", "node"), "node", "left_semi"))
    pieces = indexes.select(F.col("product_id").alias("index_id"), F.explode(F.split("elements", ",", -1)).alias("piece"))
    # Repeats go first, so that a popular share is looked up once for each index.
    listed = (pieces.select("index_id", integer_token(F.col("piece")).alias("product_id")).filter("product_id IS NOT NULL").distinct()
              .join(nodes.filter("node IS NOT NULL"), "product_id").select("index_id", "node", F.lit(1).alias("_list"), F.lit(0).alias("_held")))
    held = (edges.select(F.col("underlying").alias("node"), "share").distinct()
            .join(indexes.select(F.col("product_id").alias("index_id"), "node"), "node")
            .select("index_id", F.col("share").alias("node"), F.lit(0).alias("_list"), F.lit(1).alias("_held")))
    return (listed.unionByName(held).groupBy("index_id", "node").agg(F.max("_list").alias("_list"), F.max("_held").alias("_held"))
            .filter("_list <> _held").select("index_id", "node", F.when(F.col("_list") == 1, "list").otherwise("composition").alias("source")))
