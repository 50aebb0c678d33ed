"""Spreading hot keys over several tasks in joins.

Adaptive execution splits a skewed join partition only when both sides are
plain shuffles and the partition is large *in bytes*. Two join shapes of
the book escape it, and are salted explicitly here, for hot keys only:

* **rows against one-row-per-key tables** (curvature rows against net
  deltas or vega flags): the small side is an aggregation that reuses its
  own shuffle, which blocks the adaptive split (:func:`salt_rows`,
  :func:`spread_rows`);
* **fan-out joins** (deals on a broad index against its thousands of
  constituents or leaves): the inputs of the hot key are small, but it
  emits their product in rows (:func:`fanout_join`).

Hot keys are the keys whose row count reaches ``min_rows``, at most
``max_keys`` of them (largest first), so the key list has a proven size
bound and may be broadcast. A hot key with ``n`` rows is spread over
``ceil(n / rows_per_bucket)`` salts, at least 2 and at most ``buckets``,
so the number of salts grows with the data and the copies made of the
other side stay proportional to ``total rows / rows_per_bucket``. Results
do not change: every row of the salted side meets exactly one copy of each
matching row of the other side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
_BUCKETS = "_buckets"
_SPLIT_LEFT = "_split_left"


@dataclass(frozen=True)
class HotKeySplit:
    """When a key counts as hot and how far its rows are spread."""

    min_rows: int = 1_000_000
    max_keys: int = 10_000
    rows_per_bucket: int = 250_000
    buckets: int = 16_384


def _bucket_count(n: Column, split: HotKeySplit) -> Column:
    wanted = F.ceil(n / F.lit(split.rows_per_bucket))
    return F.least(F.greatest(wanted, F.lit(2)), F.lit(split.buckets)).cast("bigint")


def hot_keys(counts: DataFrame, keys: list[str], count_col: str,
             split: HotKeySplit, carry: tuple[str, ...] = ()) -> DataFrame:
    """At most ``split.max_keys`` keys whose ``count_col`` reaches ``split.min_rows``,
    each with its number of salts (``_buckets``) and the ``carry`` columns."""
    n = F.col(count_col)
    return (counts.filter(n >= F.lit(split.min_rows))
            .orderBy(n.desc()).limit(split.max_keys)
            .select(*keys, _bucket_count(n, split).alias(_BUCKETS), *carry))


def _tag(df: DataFrame, keys: list[str], hot: DataFrame) -> DataFrame:
    # The hot key list is bounded by max_keys rows, so broadcasting it is safe.
    return df.join(F.broadcast(hot), keys, "left")


def _one_salt(value_cols: list[str]) -> Column:
    """A salt in ``[0, _buckets)`` from a hash of the row, or 0 for a cold key."""
    salt = F.pmod(F.xxhash64(*value_cols), F.col(_BUCKETS))
    return F.coalesce(salt, F.lit(0).cast("bigint"))


def _every_salt() -> Column:
    """All salts of a hot key, or just 0 for a cold key."""
    every = F.sequence(F.lit(0).cast("bigint"), F.col(_BUCKETS) - 1)
    return F.when(F.col(_BUCKETS).isNotNull(), every).otherwise(F.array(F.lit(0).cast("bigint")))


def salt_rows(df: DataFrame, keys: list[str], hot: DataFrame, split: HotKeySplit,
              value_cols: list[str]) -> DataFrame:
    """Give each row a salt: a hash of ``value_cols`` for hot keys, else 0."""
    return _tag(df, keys, hot).withColumn(SALT, _one_salt(value_cols)).drop(_BUCKETS)


def spread_rows(df: DataFrame, keys: list[str], hot: DataFrame, split: HotKeySplit) -> DataFrame:
    """Copy each row of a hot key to every salt; other rows get salt 0."""
    return _tag(df, keys, hot).withColumn(SALT, F.explode(_every_salt())).drop(_BUCKETS)


def spread_lookup(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "left",
                  split: HotKeySplit = HotKeySplit()) -> DataFrame:
    """Join ``rows`` to a ``table`` of at most one row per key, with hot keys of ``rows`` spread over tasks.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot = hot_keys(counts, keys, "_n", split)
    return (salt_rows(rows, keys, hot, split, rows.columns)
            .join(spread_rows(table, keys, hot, split), [*keys, SALT], how).drop(SALT))


def fanout_join(left: DataFrame, right: DataFrame, keys: list[str],
                split: HotKeySplit = HotKeySplit()) -> DataFrame:
    """Inner equi-join on ``keys`` that spreads keys emitting many rows.

    A key's output is its left row count times its right row count, known
    from two map-side counts before the join. For a hot key the larger side
    is salted and the smaller side copied to every salt, so copies stay few.
    Both sides are repartitioned to a fixed number of partitions (the
    session's shuffle partitions): adaptive execution would otherwise
    coalesce the salted partitions, whose inputs are small in bytes, back
    into one task. Columns other than ``keys`` must differ between sides.
    """
    # Rows without a partner go first, so only matching rows are counted and spread.
    left = left.join(right.select(*keys).distinct(), keys, "left_semi")
    one = F.count(F.lit(1))
    n_left = left.groupBy(*keys).agg(one.alias("_n_left"))
    n_right = right.groupBy(*keys).agg(one.alias("_n_right"))
    out = n_left.join(n_right, keys, "inner").select(
        *keys, (F.col("_n_left") * F.col("_n_right")).alias("_n_out"),
        (F.col("_n_left") >= F.col("_n_right")).alias(_SPLIT_LEFT))
    hot = hot_keys(out, keys, "_n_out", split, carry=(_SPLIT_LEFT,))

    def salted(df: DataFrame, split_this_side: Column) -> DataFrame:
        salts = F.when(split_this_side, F.array(_one_salt(df.columns))).otherwise(_every_salt())
        return (_tag(df, keys, hot).withColumn(SALT, F.explode(salts))
                .drop(_BUCKETS, _SPLIT_LEFT))

    split_left = F.coalesce(F.col(_SPLIT_LEFT), F.lit(True))
    n = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lhs = salted(left, split_left).repartition(n, *keys, SALT)
    rhs = salted(right, ~split_left | F.col(_BUCKETS).isNull()).repartition(n, *keys, SALT)
    return lhs.join(rhs, keys + [SALT], "inner").drop(SALT)


def widest_key(left: DataFrame, right: DataFrame, keys: list[str]) -> int:
    """Largest ``left rows x right rows`` over matching keys (0 when none match).

    Runs one job of two map-side counts and a join of the counts.
    """
    one = F.count(F.lit(1))
    n_left = left.groupBy(*keys).agg(one.alias("_n_left"))
    n_right = right.groupBy(*keys).agg(one.alias("_n_right"))
    row = (n_left.join(n_right, keys, "inner")
           .agg(F.max(F.col("_n_left") * F.col("_n_right")).alias("widest")).first())
    return row["widest"] or 0


def join_spreading_wide_keys(left: DataFrame, right: DataFrame, keys: list[str],
                             split: HotKeySplit = HotKeySplit()) -> DataFrame:
    """Inner join on ``keys``: a plain join, or :func:`fanout_join` when one key
    would emit ``split.min_rows`` rows or more (decided by :func:`widest_key`)."""
    if widest_key(left, right, keys) >= split.min_rows:
        return fanout_join(left, right, keys, split)
    return left.join(right, keys, "inner")
