"""Tables kept current by merging new deliveries instead of rebuilding.

Both tables are :class:`~riskbook.sources.snapshots.SnapshotTable` folders:
each update writes a new committed version and records its token, so an
update that was already applied is a no-op and a stopped update leaves the
previous version in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbook.functions.measures import TRADE_KEYS
from riskbook.operators import composition as comp
from riskbook.operators.iteration import materialize
from riskbook.operators.sensitivities import (
    combine_net_delta_parts, delta_rows, net_delta_changes, net_delta_parts, net_delta_value)
from riskbook.sources import schemas
from riskbook.sources.snapshots import SnapshotTable


class NetDeltaTable:
    """Net delta per trade and currency, merged batch by batch.

    The table keeps each key's mergeable partials (exact decimal sum, double
    sum, non-finite flag) beside ``delta_sum``, so a key's result is the
    same however its rows were split into batches; rounding applies to the
    total only.
    """

    PART, CHANGES = "net_delta", "changes"

    def __init__(self, spark: SparkSession, path: str, keys=TRADE_KEYS, buckets: int = 64):
        self.table = SnapshotTable(spark, path)
        self.keys = tuple(keys)
        self.buckets = buckets

    def merge(self, trades: DataFrame, batch_id: str,
              appended: dict[str, DataFrame] | None = None) -> bool:
        """Upsert the net deltas of ``trades`` by key; False if already merged.

        Only the buckets that hold a key of the batch are rewritten.
        ``appended`` parts (such as the batch's own rows) are committed in
        the same version; see :meth:`SnapshotTable.read_appended`.
        """
        if batch_id in self.table.applied():
            return False
        touched = self.table.touched(self.PART, delta_rows(trades), self.keys[0], self.buckets)
        version, entry = self._write(self.table.read_buckets(self.PART, touched), trades, touched)
        for name, df in (appended or {}).items():
            self.table.write_part(version, name, df)
        self.table.finish(version, [], batch_id, list(appended or {}), {self.PART: entry})
        return True

    def _write(self, old: DataFrame | None, trades: DataFrame, touched: list[int]) -> tuple[int, dict]:
        new = net_delta_parts(trades, self.keys)
        if old is not None:
            new = combine_net_delta_parts(old.drop("delta_sum"), new, self.keys)
        version = self.table.begin()
        return version, self.table.write_buckets(version, self.PART, new.withColumn("delta_sum", net_delta_value()),
                                                 touched, self.keys[0], self.buckets)

    def restate(self, trades: DataFrame, run_id: str) -> bool:
        """Let a corrected run replace all rows of the trades it names; False if it did before.

        A trade is named by a row of any measure. Rows without a trade id name
        none and are added. The net deltas that differ afterwards are kept
        with the version (:meth:`changes`).
        """
        if run_id in self.table.applied():
            return False
        trade = self.keys[0]
        touched = self.table.touched(self.PART, trades, trade, self.buckets)
        before = self.table.read_buckets(self.PART, touched)
        if before is None:
            raise FileNotFoundError(f"no net deltas to restate in {self.table.path}")
        version, entry = self._write(before.join(trades.select(trade).distinct(), trade, "left_anti"), trades, touched)
        after = self.table.read_entry(self.PART, entry, touched)
        self.table.write_part(version, self.CHANGES, net_delta_changes(before, after, self.keys).withColumn("run", F.lit(run_id)))
        self.table.finish(version, [], run_id, [self.CHANGES], {self.PART: entry})
        return True

    def changes(self, run_id: str) -> DataFrame:
        """What :meth:`restate` changed: the keys, ``delta_before``, ``delta_after`` and ``change``."""
        return self.table.read_appended(self.CHANGES).filter(F.col("run") == run_id).drop("run")

    def read(self) -> DataFrame:
        table = self.table.read_buckets(self.PART)
        if table is None:
            raise FileNotFoundError(f"no committed version in {self.table.path}")
        return table.select(*self.keys, "delta_sum")


class DealTable:
    """Deals taken in from overlapping text deliveries: each once, with typed fields.

    A deal is readable if its date is a real day written as ``yyyyMMdd`` and
    its amount a plain number of up to two decimals, after a comma or a dot.
    Rows with the same id are copies. Unreadable rows are kept as delivered.
    """

    ACCEPTED, UNREADABLE = "deals", "unreadable"
    DELIVERED = T.StructType([T.StructField(f.name, T.StringType()) for f in schemas.DEALS])

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path)

    def take_in(self, delivered: DataFrame, delivery: str) -> bool:
        """Add the rows of a delivery (:attr:`DELIVERED`, all text); False if it was taken in before."""
        applied = self.table.applied()
        if delivery in applied:
            return False
        amount = F.when(F.col("amount").rlike(r"^\s*-?[0-9]{1,16}([,.][0-9]{1,2})?\s*\z"),
                        F.regexp_replace(F.regexp_replace("amount", r"\s", ""), ",", "."))
        day = F.try_to_date(F.when(F.col("date").rlike(r"^[0-9]{8}\z"), F.col("date")), "yyyyMMdd")
        read = delivered.withColumns({"_day": day, "_amount": amount.try_cast("decimal(18,2)")})
        readable = F.col("_day").isNotNull() & F.col("_amount").isNotNull()
        deals = read.filter(readable).select(
            F.col("id").try_cast("long").alias("id"), "valeur", F.col("_day").alias("date"),
            F.col("size").try_cast("int").alias("size"), F.col("_amount").alias("amount"),
            F.col("product_id").try_cast("long").alias("product_id")).dropDuplicates(["id"])
        if applied:
            deals = deals.join(self.read().select("id"), "id", "left_anti")
        return self.table.commit({}, delivery, {self.ACCEPTED: deals,
                                                self.UNREADABLE: read.filter(~readable).select(*delivered.columns)})

    def read(self) -> DataFrame:
        return self.table.read_appended(self.ACCEPTED)

    def unreadable(self) -> DataFrame:
        return self.table.read_appended(self.UNREADABLE)


def ancestors(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``nodes`` (column ``underlying``) and every node that reaches one of them."""
    seen = materialize(nodes.select("underlying").distinct())
    frontier = seen
    up = edges.select(F.col("share").alias("_child"), "underlying").distinct()
    while not frontier.isEmpty():
        found = (frontier.select(F.col("underlying").alias("_child"))
                 .join(up, "_child", "inner").select("underlying").distinct())
        frontier = materialize(found.join(seen, "underlying", "left_anti"))
        seen = materialize(seen.unionByName(frontier))
    return seen


class LookThroughTable:
    """Look-through table refreshed from further deliveries of edges.

    A delivery adds edges. Only roots that can reach a parent of a new edge
    (that parent included) change, so only they are walked again; a node
    that stops being a leaf drops out of their rows that way. Leaf types of
    other rows are updated when a new edge names the leaf with a lower
    ``seq``.
    """

    EDGES, TABLE = "edges", "look_through"

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path)

    def refresh(self, delivery: DataFrame, delivery_id: str) -> bool:
        """Apply a delivery of edges; False when it was already applied."""
        if delivery_id in self.table.applied():
            return False
        comp.check_edges(delivery)
        if self.table.latest() is None:
            edges = delivery
            table = comp.look_through(edges, validate=False)
        else:
            old_edges = self.table.read(self.EDGES)
            old_table = self.table.read(self.TABLE)
            edges = old_edges.unionByName(delivery.select(*old_edges.columns))
            touched = ancestors(edges, delivery.select("underlying"))
            seeds = touched.withColumn("weight", F.lit(1.0))
            fresh = comp.look_through_seeded(edges, seeds, validate=False)
            kept = old_table.join(touched, "underlying", "left_anti")
            table = _retype(kept, old_edges, edges, delivery).unionByName(fresh)
        return self.table.commit({self.EDGES: edges, self.TABLE: table}, delivery_id)

    def replace(self, delivery: DataFrame, delivery_id: str) -> bool:
        """Let a delivery replace all edges of each parent it names; False when it was already applied.

        Only roots that reach such a parent, before or after, are walked
        again. Shares can leave them, join them or change weight.
        """
        if delivery_id in self.table.applied():
            return False
        comp.check_edges(delivery)
        old_edges, old_table = self.table.read(self.EDGES), self.table.read(self.TABLE)
        delivery = delivery.select(*old_edges.columns)
        parents = materialize(comp.distinct_underlyings(delivery))
        removed = old_edges.join(parents, "underlying", "left_semi").select(*old_edges.columns)
        edges = old_edges.join(parents, "underlying", "left_anti").select(*old_edges.columns).unionByName(delivery)
        touched = ancestors(edges.unionByName(removed), parents)
        fresh = comp.look_through_seeded(edges, touched.withColumn("weight", F.lit(1.0)), validate=False)
        kept = _retype(old_table.join(touched, "underlying", "left_anti"), old_edges, edges, removed.unionByName(delivery))
        return self.table.commit({self.EDGES: edges, self.TABLE: kept.unionByName(fresh)}, delivery_id)

    def read(self) -> DataFrame:
        return self.table.read(self.TABLE)


def _retype(rows: DataFrame, old_edges: DataFrame, edges: DataFrame,
            delivery: DataFrame) -> DataFrame:
    """Give ``rows`` the new first-declared type of leaves a delivery re-declares."""
    named = delivery.select(F.col("share").alias("node")).distinct()
    new_types = comp.first_declared_types(edges).join(named, "node", "left_semi")
    old_types = comp.first_declared_types(old_edges).withColumnRenamed("share_type", "_old")
    changed = (new_types.join(old_types, "node", "inner")
               .filter(~F.col("share_type").eqNullSafe(F.col("_old")))
               .select(F.col("node").alias("share"), F.col("share_type").alias("_new"),
                       F.lit(True).alias("_changed")))
    return (rows.join(changed, "share", "left")
            .select("underlying", "share",
                    F.when(F.col("_changed"), F.col("_new")).otherwise(F.col("share_type"))
                    .alias("share_type"), "weight"))

