"""Streaming jobs over sensitivity and deal files as they arrive.

Every job keeps its progress (and any aggregation state) in a checkpoint
folder and writes through an exactly-once path: the Parquet file sink for
append-only output, or a :class:`~riskbook.sources.snapshots.SnapshotTable`
whose versions are tagged with the micro-batch id for joins over all batches
and for results that change per key. A restart after a stop therefore neither loses nor double-counts
rows.

``run`` helpers start a query with ``availableNow``: process every file
present, then stop. Pass ``available_now=False`` to keep a query running
on a processing-time trigger.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskbook.functions.measures import (
    THRESHOLD, TRADE_KEYS, VEGA_THRESHOLD, null_safe_equal, null_safe_key_columns,
    qualifying_vega)
from riskbook.operators.instruments import deals_with_products
from riskbook.operators.sensitivities import (
    TRADE_COLUMNS, curvature_rows, net_delta_parts, net_delta_value)
from riskbook.operators.skew import HotKeySplit, hot_keys
from riskbook.plans.incremental import NetDeltaTable
from riskbook.sources.snapshots import SnapshotTable


def _start(writer, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def _query_id(spark, checkpoint: str) -> str:
    """The id that a stream keeps in its checkpoint over all restarts."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


# --- net delta per key ---------------------------------------------------------

def delta_sum_stream(trades: DataFrame, table_path: str, checkpoint: str,
                     keys=TRADE_KEYS, available_now: bool = True,
                     interval: str = "1 minute", buckets: int = 64) -> StreamingQuery:
    """Keep a net delta table current while sensitivity files arrive.

    The streaming aggregation keeps each key's partial sums in the state
    store and emits changed keys per micro-batch (update mode); each batch
    replaces those keys' rows in the table. Rounding applies to the running
    total only. The table belongs to one checkpoint: totals of another stream
    would be replaced, so a table that holds any is refused.
    """
    parts = net_delta_parts(trades, keys)
    table_keys = tuple(keys)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table = SnapshotTable(batch.sparkSession, table_path)
        query, applied = _query_id(batch.sparkSession, checkpoint), table.applied()
        if any(not token.startswith(query) for token in applied):
            raise ValueError(f"{table_path} holds the totals of another stream or job")
        token = f"{query}-{batch_id}"
        if token in applied:
            # The state store only commits a batch that is read to its end.
            batch.write.format("noop").mode("overwrite").save()
            return
        update = batch.withColumn("delta_sum", net_delta_value()).persist()
        try:
            # Only the buckets that hold an updated key are rewritten.
            by = (table_keys[0], buckets)
            touched = table.touched("net_delta", update, *by)
            old, new = table.read_buckets("net_delta", touched), update
            if old is not None:
                cond = null_safe_equal([F.col(f"o.{k}") for k in table_keys],
                                       [F.col(f"u.{k}") for k in table_keys])
                new = old.alias("o").join(update.alias("u"), cond, "left_anti").unionByName(update)
            version = table.begin()
            table.finish(version, [], token, bucketed={"net_delta": table.write_buckets(version, "net_delta", new, touched, *by)})
        finally:
            update.unpersist()

    writer = parts.writeStream.outputMode("update").foreachBatch(upsert)
    return _start(writer, checkpoint, available_now, interval)


def read_delta_sum_table(spark, table_path: str, keys=TRADE_KEYS) -> DataFrame:
    return SnapshotTable(spark, table_path).read_buckets("net_delta").select(*keys, "delta_sum")


# --- optionality screen ----------------------------------------------------------

def stream_hot_keys(history: DataFrame, keys=TRADE_KEYS,
                    split: HotKeySplit = HotKeySplit()) -> DataFrame:
    """Hot keys for :func:`curvature_with_vega_stream`, from a batch of past rows.

    Keys whose curvature rows reach ``split.min_rows`` in ``history`` (for
    example the previous day's sensitivities), with their salt counts. At
    most ``split.max_keys`` rows, so the stream may broadcast the result.
    """
    counts = curvature_rows(history).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return hot_keys(counts, list(keys), "_n", split)


def curvature_with_vega_stream(trades: DataFrame, output_path: str, checkpoint: str,
                               mode: str = THRESHOLD, threshold: float = VEGA_THRESHOLD,
                               keys=TRADE_KEYS, salt_buckets: int = 1,
                               hot: DataFrame | None = None,
                               available_now: bool = True,
                               interval: str = "1 minute") -> StreamingQuery:
    """Screen curvature rows as files arrive; vegas may come before or after.

    The checkpoint folder holds two stored tables: the groups with a
    qualifying vega, each once, and the curvature rows whose group had none
    when they came. A batch lets through its own rows of known groups and the
    waiting rows of groups that qualify just now, so every row comes out once
    and memory does not grow with what was read before. Both tables are only
    added to.

    Adaptive execution splits the partitions of busy groups by their size.
    Groups can also be spread explicitly: all of them over ``salt_buckets``
    salts, or those of ``hot`` (from :func:`stream_hot_keys`, a bounded static
    table) each over its own salt count.

    Output is added to a plain Parquet folder, which belongs to one checkpoint.
    A batch is first written under ``_batches`` there and its files are then
    moved, so a repeated batch fills nothing twice.
    """
    key_cols = null_safe_key_columns(dict(trades.dtypes), keys)
    kcols = list(key_cols)
    is_curvature = F.col("measure") == F.lit("CURVATURE")
    needed = trades.filter(is_curvature | qualifying_vega(mode, threshold)).select(*TRADE_COLUMNS)
    n_salts = F.coalesce(F.col("_buckets"), F.lit(1).cast("bigint")) if hot is not None else F.lit(salt_buckets).cast("bigint")

    def spread(df: DataFrame) -> DataFrame:
        if hot is None:
            return df
        counts = hot.withColumns(null_safe_key_columns(dict(hot.dtypes), keys)).select(*kcols, "_buckets")
        return df.join(F.broadcast(counts), kcols, "left")

    def of_groups(rows: DataFrame, groups: DataFrame, how: str) -> DataFrame:
        """The rows with (``left_semi``) or without (``left_anti``) their group among ``groups``."""
        rows = spread(rows.withColumns(key_cols)).withColumn("_salt", F.pmod(F.xxhash64(*TRADE_COLUMNS), n_salts))
        groups = spread(groups).select(*kcols, F.explode(F.sequence(F.lit(0).cast("bigint"), n_salts - 1)).alias("_salt"))
        return rows.join(groups, [*kcols, "_salt"], how).select(*TRADE_COLUMNS)

    if SnapshotTable(trades.sparkSession, output_path).holds("_spark_metadata"):
        raise ValueError(f"{output_path} was filled by Spark's file sink, whose log hides files added otherwise; name a new folder")

    def screen(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state, output = SnapshotTable(spark, f"{checkpoint}/screen"), SnapshotTable(spark, f"{output_path}/_batches")
        query = _query_id(spark, checkpoint)
        if any(not token.startswith(query) for token in output.applied()):
            raise ValueError(f"{output_path} holds the rows of another stream")
        token, applied = f"{query}-{batch_id}", state.applied()
        if token not in applied:
            version, rows = state.begin(), batch.filter(is_curvature)
            found = batch.filter(~is_curvature).withColumns(key_cols).select(*kcols).distinct()
            if applied:
                known = state.read_appended("groups")
                new = state.write_part(version, "groups", found.join(known, kcols, "left_anti"))
                groups = known.unionByName(new)
                passed = of_groups(rows, groups, "left_semi").unionByName(
                    of_groups(state.read_appended("waiting"), new, "left_semi"))
            else:
                groups = state.write_part(version, "groups", found)
                passed = of_groups(rows, groups, "left_semi")
            # The output is safe before the state moves on: a batch stopped in between finds the same rows again.
            output.commit({"screened": passed}, token)
            state.write_part(version, "waiting", of_groups(rows, groups, "left_anti"))
            state.finish(version, [], token, ["groups", "waiting"])
        output.publish("screened", output_path)

    writer = needed.writeStream.outputMode("append").foreachBatch(screen)
    return _start(writer, checkpoint, available_now, interval)


# --- curvature rows with their net delta -------------------------------------------

def curvature_with_delta_stream(trades: DataFrame, table_path: str, checkpoint: str,
                                keys=TRADE_KEYS, available_now: bool = True,
                                interval: str = "1 minute") -> StreamingQuery:
    """Keep curvature rows and the net deltas of their groups while files arrive.

    The table at ``table_path`` is a
    :class:`~riskbook.plans.incremental.NetDeltaTable`. Each micro-batch
    merges its delta partials into it and, in the same committed version,
    appends its curvature rows (non-null keys); the version is tagged with
    the stream's id and the batch number, so a replayed batch is skipped and
    several streams may feed one table. Work per batch is the
    batch plus the per-key partials, never the curvature rows stored
    before: :func:`read_curvature_with_delta_table` attaches the current net
    deltas when the table is read, so a late delta updates every stored row
    of its group without rewriting them.
    """
    table_keys = list(keys)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            present = F.col(table_keys[0]).isNotNull()
            for k in table_keys[1:]:
                present = present & F.col(k).isNotNull()
            rows = curvature_rows(batch).filter(present).select(*TRADE_COLUMNS)
            NetDeltaTable(batch.sparkSession, table_path, keys).merge(
                batch, f"{_query_id(batch.sparkSession, checkpoint)}-{batch_id}", appended={"curvature": rows})
        finally:
            batch.unpersist()

    writer = trades.writeStream.outputMode("append").foreachBatch(apply)
    return _start(writer, checkpoint, available_now, interval)


def read_curvature_with_delta_table(spark, table_path: str, keys=TRADE_KEYS) -> DataFrame:
    """Stored curvature rows of groups with a net delta, each with that net delta.

    Both sides are file scans, so adaptive execution can split the
    partitions of a hot trade on the curvature side.
    """
    table = NetDeltaTable(spark, table_path, keys)
    rows = table.table.read_appended("curvature").select(*TRADE_COLUMNS)
    return rows.join(table.read(), list(keys), "inner").select(*TRADE_COLUMNS, "delta_sum")


# --- deal enrichment -----------------------------------------------------------------

def deals_with_products_stream(deals: DataFrame, products: DataFrame, output_path: str,
                               checkpoint: str, available_now: bool = True,
                               interval: str = "1 minute") -> StreamingQuery:
    """Append each arriving deal, enriched with its product, to a Parquet sink.

    A stream-static join against the product master; deals on unknown
    products drop out, as in the batch join.
    """
    out = deals_with_products(deals, products)
    writer = out.writeStream.format("parquet").option("path", output_path).outputMode("append")
    return _start(writer, checkpoint, available_now, interval)
