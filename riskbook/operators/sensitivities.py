"""Delta netting and the optionality screen over sensitivity rows.

Sensitivity rows (``trades``) carry ``tradeid, currency, measure, amount,
productid`` and have no unique key. A trade has several rows per currency
and measure, and one trade may hold a large share of all rows, so every
grouping below is an aggregation with a map-side partial step, and every
per-group test is a join against a small set of distinct keys instead of a
per-group buffer of rows.

The joins of curvature rows against per-group results go through
:mod:`riskbook.operators.skew`: one aggregation per group yields the group's
result and its curvature row count, and groups with many curvature rows
are spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.functions.measures import (
    CURVATURE, DELTA, MEASURES, THRESHOLD, TRADE_KEYS, VEGA, VEGA_THRESHOLD, is_finite, sums_exactly,
    null_safe_equal, null_safe_key_columns, qualifying_vega, vega_row_filter)
from riskbook.operators.skew import SALT, HotKeySplit, hot_keys, salt_rows, spread_rows

TRADE_COLUMNS = ("tradeid", "currency", "measure", "amount", "productid")

# Exact type for delta sums: amounts carry at most 8 decimals. Partials are
# added as decimal(37,8) so that the sum keeps scale 8 (two decimal(38,8)
# operands would make Spark drop a decimal place to fit precision 38).
EXACT_DELTA = "decimal(38,8)"
EXACT_DELTA_TERM = "decimal(37,8)"
DELTA_SCALE = 7


def delta_rows(trades: DataFrame) -> DataFrame:
    """Rows whose measure is exactly ``DELTA``."""
    return trades.filter(F.col("measure") == F.lit(DELTA))


def curvature_rows(trades: DataFrame) -> DataFrame:
    """Rows whose measure is exactly ``CURVATURE``."""
    return trades.filter(F.col("measure") == F.lit(CURVATURE))


def vega_filter(trades: DataFrame, mode: str = THRESHOLD,
                threshold: float = VEGA_THRESHOLD) -> DataFrame:
    """Keep every non-vega row and the vega rows that count in ``mode``."""
    return trades.filter(vega_row_filter(mode, threshold))


# --- net delta -------------------------------------------------------------

def net_delta_parts(rows: DataFrame, keys=TRADE_KEYS) -> DataFrame:
    """Mergeable partial net deltas of ``DELTA`` rows per key.

    ``exact_sum`` sums the finite amounts as decimals (each amount rounded to
    8 places), ``float_sum`` is the plain double sum and ``has_nonfinite``
    flags a NaN or infinite amount. Partials of disjoint row sets combine by
    adding sums and or-ing flags (:func:`combine_net_delta_parts`), so the
    result never depends on how rows were split or partitioned.
    """
    return delta_rows(rows).groupBy(*keys).agg(*net_delta_aggregates())


def net_delta_aggregates(amount: str = "amount") -> list[Column]:
    """The three mergeable aggregates behind a net delta (see :func:`net_delta_parts`)."""
    a = F.col(amount)
    return [F.sum(F.when(sums_exactly(a), a.cast(EXACT_DELTA))).alias("exact_sum"),
            F.sum(a).alias("float_sum"),
            F.max(F.when(a.isNotNull(), ~sums_exactly(a))).alias("has_nonfinite")]


def net_delta_value(scale: int = DELTA_SCALE) -> Column:
    """Net delta from partials: exact sum rounded half to even at ``scale``.

    A group holding NaN, infinity or an amount of 1e20 or more gives its plain double sum; a group of
    null amounts gives null.
    """
    return F.when(F.col("has_nonfinite"), F.col("float_sum")).otherwise(
        F.bround(F.col("exact_sum"), scale).cast("double"))


def combine_net_delta_parts(old: DataFrame, new: DataFrame, keys=TRADE_KEYS) -> DataFrame:
    """Add two tables of partials, matching keys null-safely."""
    o, n = old.alias("o"), new.alias("n")
    cond = null_safe_equal([F.col(f"o.{k}") for k in keys], [F.col(f"n.{k}") for k in keys])

    def add(name, term=None):
        lo, ln = F.col(f"o.{name}"), F.col(f"n.{name}")
        if term:
            lo, ln = lo.cast(term), ln.cast(term)
        return (F.when(lo.isNull(), ln).when(ln.isNull(), lo).otherwise(lo + ln)).alias(name)

    flag = F.when(F.col("o.has_nonfinite").isNull(), F.col("n.has_nonfinite")).when(
        F.col("n.has_nonfinite").isNull(), F.col("o.has_nonfinite")).otherwise(
        F.col("o.has_nonfinite") | F.col("n.has_nonfinite")).alias("has_nonfinite")
    key_cols = [F.coalesce(F.col(f"n.{k}"), F.col(f"o.{k}")).alias(k) for k in keys]
    exact = add("exact_sum", EXACT_DELTA_TERM).cast(EXACT_DELTA).alias("exact_sum")
    return o.join(n, cond, "full").select(*key_cols, exact, add("float_sum"), flag)


def net_delta_changes(before: DataFrame, after: DataFrame, keys=TRADE_KEYS) -> DataFrame:
    """Keys whose net delta differs between two :func:`delta_sum` tables.

    Columns: the keys, ``delta_before``, ``delta_after`` and ``change``:
    ``added`` or ``removed`` if only one table has the key, else ``changed``.
    Two nulls or two NaNs do not differ.
    """
    b = before.withColumn("_before", F.lit(True)).alias("b")
    a = after.withColumn("_after", F.lit(True)).alias("a")
    same_key = null_safe_equal([F.col(f"b.{k}") for k in keys], [F.col(f"a.{k}") for k in keys])
    joined = b.join(a, same_key, "full")
    change = F.when(F.col("_before").isNull(), "added").when(F.col("_after").isNull(), "removed").otherwise("changed")
    return (joined.filter(~F.col("b.delta_sum").eqNullSafe(F.col("a.delta_sum")))
            .select(*(F.coalesce(f"b.{k}", f"a.{k}").alias(k) for k in keys), F.col("b.delta_sum").alias("delta_before"),
                    F.col("a.delta_sum").alias("delta_after"), change.alias("change")))


def delta_sum(trades: DataFrame, keys=TRADE_KEYS, scale: int = DELTA_SCALE) -> DataFrame:
    """Net delta per trade and currency, rounded half to even at ``scale``.

    One row per distinct key among ``DELTA`` rows; null keys form their own
    groups and strings compare exactly (``eur`` and ``EUR`` differ).
    """
    return net_delta_parts(trades, keys).select(
        *keys, net_delta_value(scale).alias("delta_sum"))


def net_delta_by_currency(trades: DataFrame, scale: int = DELTA_SCALE) -> DataFrame:
    """Portfolio net delta per currency, with the same exact-sum rule as :func:`delta_sum`.

    A delta ladder across all trades; null currency is a group. Few groups,
    so the partial sums per task are tiny before the shuffle.
    """
    parts = delta_rows(trades).groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_rows"), *net_delta_aggregates())
    return parts.select("currency", "n_rows", net_delta_value(scale).alias("delta_sum"))


def net_delta_by_underlying(trades: DataFrame, products: DataFrame,
                            scale: int = DELTA_SCALE) -> DataFrame:
    """Net delta per risk underlying and currency, under the :func:`delta_sum` rule.

    A delta on a derivative is risk on its underlying: the row's product is
    replaced by the product's ``ul_id`` when it has one, and kept otherwise
    (equities, indexes, products missing from the master, null ids).

    Partials are first netted per ``(productid, currency)`` map-side, so
    the join with the product master carries one row per product and
    currency, however many rows a hot product or trade holds; the partials
    then merge exactly per underlying. Columns ``underlying_id, currency,
    n_rows, delta_sum``.
    """
    parts = delta_rows(trades).groupBy("productid", "currency").agg(
        F.count(F.lit(1)).alias("n_rows"), *net_delta_aggregates())
    master = products.select(F.col("id").alias("productid"), F.col("ul_id").alias("_ul_id"))
    underlying = F.coalesce(F.col("_ul_id"), F.col("productid")).alias("underlying_id")
    merged = (parts.join(master, "productid", "left")
              .groupBy(underlying, "currency")
              .agg(F.sum("n_rows").alias("n_rows"),
                   F.sum("exact_sum").cast(EXACT_DELTA).alias("exact_sum"),
                   F.sum("float_sum").alias("float_sum"),
                   F.max("has_nonfinite").alias("has_nonfinite")))
    return merged.select("underlying_id", "currency", "n_rows",
                         net_delta_value(scale).alias("delta_sum"))


def trade_groups(trades: DataFrame, keys=TRADE_KEYS, mode: str = THRESHOLD,
                 threshold: float = VEGA_THRESHOLD) -> DataFrame:
    """One row per key over the rows of a known measure, with what the risk joins need to know.

    Net delta partials over ``DELTA`` rows (see :func:`net_delta_parts`),
    ``n_delta`` and ``n_curvature`` row counts, and ``has_vega``: whether a
    vega qualifies in ``mode``. Null keys form their own groups. All of it
    aggregates map-side before the single shuffle.
    """
    a = F.col("amount")
    is_delta = F.col("measure") == F.lit(DELTA)
    return trades.filter(F.col("measure").isin(*MEASURES)).groupBy(*keys).agg(
        F.sum(F.when(is_delta & sums_exactly(a), a.cast(EXACT_DELTA))).alias("exact_sum"),
        F.sum(F.when(is_delta, a)).alias("float_sum"),
        F.max(F.when(is_delta & a.isNotNull(), ~sums_exactly(a))).alias("has_nonfinite"),
        F.count(F.when(is_delta, 1)).alias("n_delta"),
        F.count(F.when(F.col("measure") == F.lit(CURVATURE), 1)).alias("n_curvature"),
        F.max(F.coalesce(qualifying_vega(mode, threshold), F.lit(False))).alias("has_vega"))


def net_delta_from_groups(groups: DataFrame, keys=TRADE_KEYS,
                          scale: int = DELTA_SCALE) -> DataFrame:
    """The :func:`delta_sum` table taken from :func:`trade_groups`."""
    return groups.filter(F.col("n_delta") > 0).select(
        *keys, net_delta_value(scale).alias("delta_sum"))


def _salted_join(rows: DataFrame, groups: DataFrame, keys: list[str], how: str,
                 split: HotKeySplit) -> DataFrame:
    """Join ``rows`` to one-row-per-key ``groups`` (with ``n_curvature``), salting hot keys."""
    hot = hot_keys(groups, keys, "n_curvature", split)
    salted = salt_rows(rows, keys, hot, split, list(TRADE_COLUMNS))
    spread = spread_rows(groups.drop("n_curvature"), keys, hot, split)
    return salted.join(spread, keys + [SALT], how).drop(SALT)


def curvature_with_delta(trades: DataFrame, groups: DataFrame | None = None,
                         keys=TRADE_KEYS, split: HotKeySplit = HotKeySplit()) -> DataFrame:
    """Attach the net delta of its trade and currency to every curvature row.

    Curvature rows with a null key or without delta rows drop out; repeated
    curvature rows stay. ``groups`` may pass a precomputed
    :func:`trade_groups`. Keys with many curvature rows are salted
    (:mod:`riskbook.operators.skew`).
    """
    keys = list(keys)
    groups = trade_groups(trades, keys) if groups is None else groups
    net = groups.filter(F.col("n_delta") > 0).select(
        *keys, "n_curvature", net_delta_value().alias("delta_sum"))
    other = [c for c in trades.columns if c not in keys]
    return _salted_join(curvature_rows(trades), net, keys, "inner", split).select(
        *keys, *other, "delta_sum")


def curvature_without_delta(trades: DataFrame, groups: DataFrame | None = None,
                            keys=TRADE_KEYS, split: HotKeySplit = HotKeySplit()) -> DataFrame:
    """Curvature rows that :func:`curvature_with_delta` drops, for reconciliation."""
    keys = list(keys)
    groups = trade_groups(trades, keys) if groups is None else groups
    with_delta = groups.filter(F.col("n_delta") > 0).select(*keys, "n_curvature")
    return _salted_join(curvature_rows(trades), with_delta, keys, "left_anti", split).select(
        *trades.columns)


def row_counts(net: DataFrame, joined: DataFrame) -> DataFrame:
    """Row counts of the net delta table and of the curvature-with-delta rows."""
    return (net.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit("delta_sum").alias("dataset"), "n_rows")
            .unionByName(joined.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit("curvature_with_delta").alias("dataset"), "n_rows")))


# --- optionality screen ----------------------------------------------------

def _with_null_safe_keys(df: DataFrame, keys) -> tuple[DataFrame, list[str]]:
    cols = null_safe_key_columns(dict(df.dtypes), keys)
    return df.withColumns(cols), list(cols)


def curvature_with_vega(trades: DataFrame, mode: str = THRESHOLD,
                        threshold: float = VEGA_THRESHOLD, keys=TRADE_KEYS,
                        split: HotKeySplit = HotKeySplit()) -> DataFrame:
    """Curvature rows of groups that carry at least one qualifying vega.

    Groups compare null-safely. Vegas are tested one by one, never summed.
    One aggregation per group finds the groups with a qualifying vega (and
    their curvature row counts); the curvature rows are then semi-joined to
    those groups, with hot groups salted, so no group's rows are ever
    buffered together.
    """
    screened = trades.filter(F.col("measure").isin(CURVATURE, VEGA))
    keyed, kcols = _with_null_safe_keys(screened, keys)
    groups = (keyed.groupBy(*kcols)
              .agg(F.max(F.coalesce(qualifying_vega(mode, threshold), F.lit(False))).alias("_q"),
                   F.count(F.when(F.col("measure") == F.lit(CURVATURE), 1)).alias("n_curvature"))
              .filter(F.col("_q") & (F.col("n_curvature") > 0)).drop("_q"))
    curv, _ = _with_null_safe_keys(curvature_rows(trades), keys)
    return _salted_join(curv, groups, kcols, "left_semi", split).select(*trades.columns)


def screened_curvature_with_delta(trades: DataFrame, mode: str = THRESHOLD,
                                  threshold: float = VEGA_THRESHOLD, keys=TRADE_KEYS,
                                  split: HotKeySplit = HotKeySplit()) -> DataFrame:
    """Curvature rows with their net delta, kept only in groups with a material vega.

    Rows with a null key never carry a net delta, so plain key equality
    serves; one aggregation gives both the net delta and the vega test.
    """
    keys = list(keys)
    groups = trade_groups(trades, keys, mode, threshold)
    chosen = groups.filter((F.col("n_delta") > 0) & F.col("has_vega")).select(
        *keys, "n_curvature", net_delta_value().alias("delta_sum"))
    other = [c for c in trades.columns if c not in keys]
    return _salted_join(curvature_rows(trades), chosen, keys, "inner", split).select(
        *keys, *other, "delta_sum")


def vega_without_curvature(trades: DataFrame, mode: str = THRESHOLD,
                           threshold: float = VEGA_THRESHOLD, keys=TRADE_KEYS) -> DataFrame:
    """Groups with qualifying vegas but no curvature row, with their vega count.

    A single aggregation: nulls group together, which is null-safe grouping.
    """
    return (trades.filter(F.col("measure").isin(CURVATURE, VEGA)).groupBy(*keys)
            .agg(F.count(F.when(qualifying_vega(mode, threshold), 1)).alias("n_vega"),
                 F.count(F.when(F.col("measure") == F.lit(CURVATURE), 1)).alias("_n_curv"))
            .filter((F.col("n_vega") > 0) & (F.col("_n_curv") == 0))
            .select(*keys, "n_vega"))


def measure_buckets(trades: DataFrame, keys=TRADE_KEYS) -> DataFrame:
    """Number of rows per trade, currency and measure; nulls are values."""
    return trades.groupBy(*keys, "measure").agg(F.count(F.lit(1)).alias("n_rows"))


# --- data quality ----------------------------------------------------------

def quarantine_reason() -> Column:
    """First fault of a sensitivity row, or null for a clean row."""
    a = F.col("amount")
    return (F.when(F.col("tradeid").isNull(), F.lit("null_tradeid"))
            .when(~F.coalesce(F.col("measure").isin(*MEASURES), F.lit(False)),
                  F.lit("bad_measure"))
            .when(a.isNull() | ~is_finite(a), F.lit("bad_amount")))


def split_quarantine(trades: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (quarantined rows with ``reason``, clean rows unchanged)."""
    tagged = trades.withColumn("reason", quarantine_reason())
    bad = tagged.filter(F.col("reason").isNotNull())
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    return bad, clean


def approx_distinct_trades_by_currency(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct trades per currency (null is a group)."""
    return trades.groupBy("currency").agg(
        F.approx_count_distinct("tradeid", rsd=rsd).cast("double").alias("approx_trades"))


def trades_without_deal(trades: DataFrame, deals: DataFrame) -> DataFrame:
    """Trades that carry sensitivities but match no booked deal.

    Rows are first counted per trade (map-side, so a trade holding a large
    share of all rows is one row before the shuffle), then the per-trade
    table is anti-joined to the deal ids. Rows with a null trade id are
    left to the quarantine. Columns ``tradeid, n_rows, n_currencies``
    (distinct non-null currencies).
    """
    per_trade = (trades.filter(F.col("tradeid").isNotNull()).groupBy("tradeid")
                 .agg(F.count(F.lit(1)).alias("n_rows"),
                      F.countDistinct("currency").alias("n_currencies")))
    ids = deals.select(F.col("id").alias("_deal_id"))
    return per_trade.join(ids, F.col("tradeid") == F.col("_deal_id"), "left_anti")


def nonstandard_codes(trades: DataFrame) -> DataFrame:
    """Currency and measure codes not written in their standard form.

    A code is standard when it equals itself upper-cased with outer spaces
    removed. Each other raw code is reported with that standard form and
    its row count (``field, code, standard_code, n_rows``), so the feed can
    be fixed upstream; the netting and the screen compare codes exactly and
    would otherwise miss these rows.
    """
    def report(field: str) -> DataFrame:
        raw = F.col(field)
        standard = F.upper(F.trim(raw))
        return (trades.filter(raw != standard)
                .groupBy(raw.alias("code"))
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(field).alias("field"), "code",
                        F.upper(F.trim("code")).alias("standard_code"), "n_rows"))
    return report("currency").unionByName(report("measure"))
