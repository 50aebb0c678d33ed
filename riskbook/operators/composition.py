"""Index composition: nodes, edges and the distributed look-through.

Input is an edge table ``seq, underlying, share, share_type, weight``: the
parent (``underlying``) holds the child (``share``) with ``weight``. A node
is a *leaf* when it never appears as ``underlying``; declared types play no
part in that. Names compare exactly.

The look-through weight of leaf L in root R is the sum, over all directed
paths from R to L, of the product of the edge weights along the path. Each
edge row is a separate edge, so repeated edges add up; nothing is
normalised or rounded.

It is computed for all roots at once by walking a frontier of
``(root, node, weight)`` one level per round: join the frontier to the
edges leaving ``node``, multiply the weights and sum by ``(root, node)``.
The sum keeps each round bounded by the number of node pairs, where the
number of paths can grow exponentially with depth. Leaf rows leave the
frontier as they appear; the walk ends when no inner node is left. Only a
row count per round reaches the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbook.operators.iteration import GraphCycleError, materialize
from riskbook.operators.skew import HotKeySplit, fanout_join, spread_lookup

INDEX_TYPE = "INDEX"
# Levels after which a walk proves once that it will end.
PROOF_DEPTH = 16


class InvalidCompositionError(ValueError):
    """An edge has a null name or weight."""


# --- nodes and edges -------------------------------------------------------

def distinct_underlyings(edges: DataFrame) -> DataFrame:
    """Every node that has children, inner nodes included."""
    return edges.select("underlying").distinct()


def _parents(edges: DataFrame, name: str = "node") -> DataFrame:
    return edges.select(F.col("underlying").alias(name)).distinct()


def first_declared_types(edges: DataFrame) -> DataFrame:
    """``node, share_type`` for every child node: the type of its lowest-``seq`` edge.

    The type is kept even when null or odd; ``min`` of a ``(seq, type)``
    struct picks it deterministically and aggregates partially map-side.
    """
    return edges.groupBy(F.col("share").alias("node")).agg(
        F.min(F.struct("seq", "share_type")).getField("share_type").alias("share_type"))


def node_catalog(edges: DataFrame) -> DataFrame:
    """Every node once, with the type declared by its first edge as a child.

    Nodes that are never children (top-level indexes) get a null type.
    """
    return _parents(edges).join(first_declared_types(edges), "node", "full").select(
        "node", "share_type")


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Each parent with its children and weights in file (``seq``) order."""
    ordered = F.sort_array(F.collect_list(F.struct("seq", "share", "weight")))
    return (edges.groupBy("underlying")
            .agg(F.count(F.lit(1)).alias("n_children"), ordered.alias("_kids"))
            .select("underlying", "n_children",
                    F.transform("_kids", lambda k: k["share"]).alias("children"),
                    F.transform("_kids", lambda k: k["weight"]).alias("weights")))


def classify_edges(edges: DataFrame, split: HotKeySplit = HotKeySplit()) -> DataFrame:
    """Each edge with ``is_leaf``: true when its child never holds anything.

    The edges of a very popular share are spread over tasks.
    """
    parents = _parents(edges, "share").withColumn("_inner", F.lit(True))
    return (spread_lookup(edges.select("seq", "underlying", "share"), parents, ["share"], "left", split)
            .select("seq", "underlying", "share", F.col("_inner").isNull().alias("is_leaf")))


def childless_index_nodes(edges: DataFrame) -> DataFrame:
    """Nodes declared ``INDEX`` on some edge that hold nothing (so act as leaves)."""
    per_share = edges.groupBy(F.col("share").alias("node")).agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.max(F.coalesce(F.col("share_type") == F.lit(INDEX_TYPE), F.lit(False))).alias("_idx"))
    return (per_share.filter("_idx").join(_parents(edges), "node", "left_anti")
            .select("node", "n_edges"))


def conflicting_share_types(edges: DataFrame) -> DataFrame:
    """Nodes that different edges declare with different non-null types."""
    return (edges.groupBy(F.col("share").alias("node"))
            .agg(F.array_sort(F.collect_set("share_type")).alias("share_types"))
            .withColumn("n_types", F.size("share_types"))
            .filter(F.col("n_types") >= 2))


def duplicate_edges(edges: DataFrame) -> DataFrame:
    """Parent-child pairs delivered on more than one edge row."""
    return (edges.groupBy("underlying", "share")
            .agg(F.count(F.lit(1)).alias("n_edges"), F.sum("weight").alias("total_weight"),
                 F.min("seq").alias("first_seq"))
            .filter(F.col("n_edges") >= 2))


def null_field_edges(edges: DataFrame) -> DataFrame:
    """Edges with a null parent, child or weight."""
    return edges.filter(F.col("underlying").isNull() | F.col("share").isNull()
                        | F.col("weight").isNull())


# --- look-through ----------------------------------------------------------

def _weighted_steps(edges: DataFrame, leaf_types: bool = False, split: HotKeySplit = HotKeySplit()) -> DataFrame:
    """Edges summed per (parent, child), flagged when the child is a leaf.

    Summing parallel edges first is exact: every path through one of them
    contributes its weight times the rest of the path. With ``leaf_types``
    each step carries its child's first declared type, so the walk hands it
    on to the leaf rows instead of joining it to the (much larger) result.
    What is known of a child is one row, however many parents hold it; the
    steps to a very popular child are spread over tasks to meet that row.
    """
    summed = edges.groupBy("underlying", "share").agg(F.sum("weight").alias("weight"))
    # Children per parent: a child with none is a leaf; the count is carried
    # so that each round can measure its widest join key without a join.
    children = summed.groupBy(F.col("underlying").alias("share")).agg(
        F.count(F.lit(1)).alias("_n_kids"))
    if leaf_types:
        types = first_declared_types(edges).withColumnRenamed("node", "share")
        children = types.join(children, "share", "left")
    else:
        children = children.withColumn("share_type", F.lit(None).cast("string"))
    steps = spread_lookup(summed, children, ["share"], "left", split)
    return steps.select(F.col("underlying").alias("_from"), F.col("share").alias("node"),
                        F.col("weight").alias("_w"), F.col("_n_kids").isNull().alias("is_leaf"),
                        "share_type", F.coalesce("_n_kids", F.lit(0)).alias("_fanout"))


def _cycle_ahead(steps: DataFrame, pending: DataFrame) -> bool:
    """Whether a node of ``pending`` reaches a directed cycle.

    Edges into nodes that lead nowhere further are peeled off, round by
    round, until nothing changes; what stays leads into a cycle.
    """
    left = materialize(steps.filter(~F.col("is_leaf")).select("_from", "node"))
    size, before = left.count(), None
    while size and size != before:
        leading = left.select(F.col("_from").alias("node")).distinct()
        left = materialize(left.join(leading, "node", "left_semi").select("_from", "node"))
        before, size = size, left.count()
    return bool(size) and not pending.join(left.select(F.col("_from").alias("node")).distinct(),
                                           "node", "left_semi").isEmpty()


def leaf_paths(edges: DataFrame, seeds: DataFrame | None = None,
               split: HotKeySplit = HotKeySplit(), leaf_types: bool = False) -> DataFrame:
    """Summed path weights from each root to each reachable leaf.

    Returns ``underlying, share, weight, max_edges`` where ``max_edges`` is
    the length of the longest path between the two, and with ``leaf_types``
    also ``share_type``, the type on the lowest-``seq`` edge naming the
    leaf. Roots are all parents, or the ``seeds`` (``underlying, weight``)
    given, whose weight scales their rows; a seed that holds nothing gives
    no rows.

    Graphs of any depth are walked to their end. A cycle within reach of a
    root raises :class:`GraphCycleError`; a truncated result is never
    returned.
    """
    # Edges are reused every round, so they are cached; their lineage is one
    # scan, cheap to recompute if an executor is lost.
    steps = _weighted_steps(edges, leaf_types, split).persist(StorageLevel.MEMORY_AND_DISK)
    # A node held by many roots and holding many children emits roots x
    # children rows in a round's join, from inputs that are small in bytes,
    # which adaptive execution cannot see. Each round's statistics job also
    # finds the widest such product (frontier rows carry their node's child
    # count, ``_fanout``); past ``split.min_rows`` the round uses the fan-out
    # join, which spreads those nodes over tasks.
    if seeds is None:
        frontier = steps.select(F.col("_from").alias("root"), "node",
                                F.col("_w").alias("weight"), "is_leaf", "share_type", "_fanout")
    else:
        s = seeds.select(F.col("underlying").alias("_from"), F.col("weight").alias("_seed"))
        frontier = (s.join(steps, "_from", "inner")
                    .groupBy(F.col("_from").alias("root"), "node", "is_leaf", "share_type",
                             "_fanout")
                    .agg(F.sum(F.col("_seed") * F.col("_w")).alias("weight")))
    done = []
    depth = 1
    while True:
        frontier = materialize(frontier.select("root", "node", "weight", "is_leaf", "share_type",
                                               "_fanout"))
        done.append(frontier.filter("is_leaf").select(
            "root", "node", "share_type", "weight", F.lit(depth).alias("n_edges")))
        pending = frontier.filter(~F.col("is_leaf"))
        stats = (pending.groupBy("node")
                 .agg(F.count(F.lit(1)).alias("_n"),
                      F.count(F.when(F.col("root") == F.col("node"), 1)).alias("_loops"),
                      F.max("_fanout").alias("_kids"))
                 .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n"),
                      F.coalesce(F.sum("_loops"), F.lit(0)).alias("loops"),
                      F.max(F.col("_n") * F.col("_kids")).alias("widest"))
                 .first())
        if stats["n"] == 0:
            break
        if stats["loops"] or (depth == PROOF_DEPTH and _cycle_ahead(steps, pending)):
            steps.unpersist()
            raise GraphCycleError("composition holds a directed cycle")
        # The type belongs to the node being left, so it is not carried on.
        moving = pending.select("root", F.col("node").alias("_from"), "weight")
        if (stats["widest"] or 0) >= split.min_rows:
            joined = fanout_join(moving, steps, ["_from"], split)
        else:
            joined = moving.join(steps, "_from", "inner")
        frontier = (joined.groupBy("root", "node", "is_leaf", "share_type", "_fanout")
                    .agg(F.sum(F.col("weight") * F.col("_w")).alias("weight")))
        depth += 1
    steps.unpersist()
    rows = done[0]
    for part in done[1:]:
        rows = rows.unionByName(part)
    # The type is a function of the leaf, so grouping by it changes no group.
    paths = rows.groupBy(F.col("root").alias("underlying"), F.col("node").alias("share"),
                         "share_type").agg(F.sum("weight").alias("weight"),
                                           F.max("n_edges").alias("max_edges"))
    if leaf_types:
        return paths.select("underlying", "share", "share_type", "weight", "max_edges")
    return paths.select("underlying", "share", "weight", "max_edges")


def check_edges(edges: DataFrame) -> None:
    """Raise :class:`InvalidCompositionError` if an edge has a null name or weight."""
    if not null_field_edges(edges).isEmpty():
        raise InvalidCompositionError("composition has an edge with a null name or weight")




def look_through(edges: DataFrame, validate: bool = True) -> DataFrame:
    """Effective weight of each leaf share in every parent node, nesting included.

    Columns ``underlying, share, share_type, weight``; ``share_type`` is the
    type on the lowest-``seq`` edge naming the leaf. Null names or weights
    and cycles raise instead of giving a wrong result.
    """
    if validate:
        check_edges(edges)
    return leaf_paths(edges, leaf_types=True).select(
        "underlying", "share", "share_type", "weight")


def look_through_changes(before: DataFrame, after: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Leaf weights that differ between two deliveries of edges by more than ``tolerance``.

    Columns ``underlying, share, weight_before, weight_after``; a pair that
    only one delivery has is null in the other's column.
    """
    old, new = (look_through(edges).select("underlying", "share", F.col("weight").alias(name))
                for edges, name in ((before, "weight_before"), (after, "weight_after")))
    same = F.abs(F.col("weight_before") - F.col("weight_after")) <= tolerance
    return old.join(new, ["underlying", "share"], "full").filter(~F.coalesce(same, F.lit(False)))


def top_level_seeds(edges: DataFrame, weight: float = 1.0) -> DataFrame:
    """Parents that no edge holds, each with seed ``weight``."""
    children = edges.select(F.col("share").alias("underlying")).distinct()
    return (distinct_underlyings(edges).join(children, "underlying", "left_anti")
            .withColumn("weight", F.lit(weight)))


def look_through_seeded(edges: DataFrame, seeds: DataFrame | None = None,
                        validate: bool = True) -> DataFrame:
    """Look-through from ``seeds`` (``underlying, weight``) only.

    Defaults to the top-level nodes with weight 1. Inner nodes get no rows
    of their own.
    """
    if validate:
        check_edges(edges)
    seeds = top_level_seeds(edges) if seeds is None else seeds
    return leaf_paths(edges, seeds, leaf_types=True).select(
        "underlying", "share", "share_type", "weight")


def look_through_maps(paths: DataFrame) -> DataFrame:
    """One row per root: ``n_shares`` and a map from leaf share to weight."""
    return paths.groupBy("underlying").agg(
        F.count(F.lit(1)).alias("n_shares"),
        F.map_from_entries(F.collect_list(F.struct("share", "weight"))).alias("weights"))


def flatten_weight_maps(maps: DataFrame) -> DataFrame:
    """Inverse of :func:`look_through_maps`: one ``underlying, share, weight`` row per entry."""
    return maps.select("underlying", F.explode("weights").alias("share", "weight"))


def parent_weight_check(edges: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Parents whose direct weights do not sum to 1 within ``tolerance``, or
    that hold a child with a zero or negative weight.

    Such parents make look-through totals drift from 1; the check reads
    only the edges, so it runs before the walk.
    """
    return (edges.groupBy("underlying")
            .agg(F.count(F.lit(1)).alias("n_edges"), F.sum("weight").alias("weight_sum"),
                 F.count(F.when(F.col("weight") <= 0, 1)).alias("n_nonpositive"))
            .filter((F.abs(F.col("weight_sum") - F.lit(1.0)) > F.lit(tolerance))
                    | (F.col("n_nonpositive") > 0)))


def root_weight_totals(paths: DataFrame) -> DataFrame:
    """Per root: number of reachable leaves and the sum of their weights."""
    return paths.groupBy("underlying").agg(F.count(F.lit(1)).alias("n_leaves"),
                                           F.sum("weight").alias("total_weight"))


def share_index_counts(paths: DataFrame) -> DataFrame:
    """Per leaf share: number of parent nodes that hold it at any depth."""
    return paths.groupBy("share").agg(F.count(F.lit(1)).alias("n_holders"))


def node_depth(edges: DataFrame) -> DataFrame:
    """Per parent: ``depth``, the edges on the longest path down to a leaf.

    Round by round, edges go whose child holds nothing any more; a parent's
    depth is the number of rounds it lasts. No pairs of parents and leaves are built.
    """
    check_edges(edges)
    left = materialize(edges.select("underlying", "share").distinct())
    lasting = left.select("underlying", F.lit(1).alias("depth")).distinct()
    size, rounds = left.count(), 1
    while size:
        leading = left.select(F.col("underlying").alias("share")).distinct()
        left = materialize(left.join(leading, "share", "left_semi").select("underlying", "share"))
        before, size, rounds = size, left.count(), rounds + 1
        if size == before:
            raise GraphCycleError("composition holds a cycle")
        lasting = lasting.unionByName(left.select("underlying", F.lit(rounds).alias("depth")).distinct())
    return lasting.groupBy("underlying").agg(F.max("depth").alias("depth"))


def top_shares(look: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` leaves with the largest absolute weight in each root.

    Ties break on the share name. Spark plans the ``rank <= n`` filter as a
    per-partition group limit before the shuffle, so a root with many leaves
    sends only its local top ``n`` per partition.
    """
    w = Window.partitionBy("underlying").orderBy(F.abs("weight").desc(), F.col("share"))
    return (look.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("underlying", "rank", "share", "share_type", "weight"))


def preview(df: DataFrame, order: list[str], n: int = 20) -> DataFrame:
    """A repeatable first page: the first ``n`` rows in ``order``."""
    return df.orderBy(*order).limit(n)


# --- validation ------------------------------------------------------------

def _peeled(links: DataFrame) -> DataFrame | None:
    """``links`` (``u, s``) without those that lead into no cycle or come from none; None if nothing is left."""
    left = materialize(links)
    size = left.count()
    while size:
        heads = left.select(F.col("s").alias("u")).distinct()
        tails = left.select(F.col("u").alias("s")).distinct()
        left = materialize(left.join(heads, "u", "left_semi").join(tails, "s", "left_semi").select("u", "s"))
        before, size = size, left.count()
        if size == before:
            return left
    return None


def _first_reaching(links: DataFrame) -> DataFrame:
    """``node, label``: of all nodes that reach a node, itself included, the one whose name comes first."""
    labels = links.select(F.explode(F.array("u", "s")).alias("node")).distinct().withColumn("label", F.col("node"))
    while True:
        labels = materialize(labels.select("node", "label"))
        handed_on = links.join(labels.withColumnRenamed("node", "u"), "u").select(F.col("s").alias("node"), "label", F.lit(None).cast("string").alias("own"))
        grown = materialize(labels.withColumn("own", F.col("label")).unionByName(handed_on)
                            .groupBy("node").agg(F.min("label").alias("label"), F.max("own").alias("own")))
        if grown.filter("label < own").isEmpty():
            return labels
        labels = grown


def cycle_edges(edges: DataFrame) -> DataFrame:
    """Edges (non-null fields) that lie on a directed cycle.

    Edges that lead into no cycle are peeled off first. In what is left, labels
    run forward: each node learns the first name among all nodes that reach it.
    The nodes under one label from which its owner can be reached again are a
    strongly connected part, and the edges within it are on a cycle. Then the
    rest is searched. Every table has at most one row per node or edge.
    """
    known = edges.filter(F.col("underlying").isNotNull() & F.col("share").isNotNull() & F.col("weight").isNotNull())
    left = _peeled(known.select(F.col("underlying").alias("u"), F.col("share").alias("s")).distinct())
    on_cycle = None
    while left is not None:
        labels = _first_reaching(left)
        side = lambda end, labels=labels: labels.select(F.col("node").alias(end), F.col("label").alias(f"_{end}"))
        # Links between parts under different labels cannot be on a cycle.
        inner = materialize(left.join(side("u"), "u").join(side("s"), "s").filter("_u = _s").select("u", "s"))
        part = found = materialize(labels.filter("node = label").select("node"))
        while not found.isEmpty():
            back = inner.join(found.withColumnRenamed("node", "s"), "s").select(F.col("u").alias("node")).distinct()
            found = materialize(back.join(part, "node", "left_anti"))
            part = materialize(part.unionByName(found))
        ends = [part.withColumnRenamed("node", end) for end in ("u", "s")]
        closed = inner.join(ends[0], "u", "left_semi").join(ends[1], "s", "left_semi").select("u", "s")
        on_cycle = closed if on_cycle is None else on_cycle.unionByName(closed)
        left = _peeled(left.join(ends[0], "u", "left_anti").join(ends[1], "s", "left_anti").select("u", "s"))
    if on_cycle is None:
        return edges.filter(F.lit(False)).select("seq", "underlying", "share", "weight")
    links = on_cycle.select(F.col("u").alias("underlying"), F.col("s").alias("share"))
    return known.join(links, ["underlying", "share"], "left_semi").select("seq", "underlying", "share", "weight")


def composition_problems(edges: DataFrame) -> DataFrame:
    """Edges that block a look-through: ``null_field`` or ``cycle`` rows."""
    nulls = null_field_edges(edges).select("seq", "underlying", "share", "weight",
                                           F.lit("null_field").alias("problem"))
    cycles = cycle_edges(edges).withColumn("problem", F.lit("cycle"))
    return nulls.unionByName(cycles)
