"""Sensitivity measures and the vega tests of the optionality screen.

Measure names compare exactly: ``delta`` or ``CURVATURE `` (trailing space)
are not recognised measures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELTA = "DELTA"
CURVATURE = "CURVATURE"
VEGA = "VEGA"
MEASURES = (DELTA, CURVATURE, VEGA)

# Trades are grouped by trade and risk-factor currency.
TRADE_KEYS = ("tradeid", "currency")

# Smallest absolute vega that counts as material (the bound is included).
VEGA_THRESHOLD = 1e-4

PRESENT, NONZERO, THRESHOLD = "present", "nonzero", "threshold"
VEGA_MODES = (PRESENT, NONZERO, THRESHOLD)

INFINITY = float("inf")
# Far beyond any real sensitivity, and ten billion of them still fit a decimal(38,8).
LARGEST_EXACT = 1e20


def is_measure(name: str, measure: str = "measure") -> Column:
    """Null-safe exact test of the measure column; never returns null."""
    return F.coalesce(F.col(measure) == F.lit(name), F.lit(False))


def is_finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(INFINITY))


def sums_exactly(c: Column) -> Column:
    """False for NaN, infinity and amounts too large to add up as decimals."""
    return F.abs(c) < F.lit(LARGEST_EXACT)


def qualifying_vega(mode: str = THRESHOLD, threshold: float = VEGA_THRESHOLD,
                    amount: str = "amount") -> Column:
    """True for a vega row that counts in the given screen mode (null counts as false).

    * ``present``: any vega row, whatever its amount;
    * ``nonzero``: a vega whose amount is non-null and not zero (NaN counts);
    * ``threshold``: a vega whose amount is non-null, not NaN and of absolute
      value at least ``threshold``.

    The plain ``measure = 'VEGA'`` conjunct reaches the Parquet scan as a
    pushed filter when the predicate is used in ``filter``.
    """
    a = F.col(amount)
    vega = F.col("measure") == F.lit(VEGA)
    if mode == PRESENT:
        return vega
    if mode == NONZERO:
        return vega & a.isNotNull() & (a != F.lit(0.0))
    if mode == THRESHOLD:
        return vega & a.isNotNull() & ~F.isnan(a) & (F.abs(a) >= F.lit(threshold))
    raise ValueError(f"unknown vega mode {mode!r}; expected one of {VEGA_MODES}")


def vega_row_filter(mode: str = THRESHOLD, threshold: float = VEGA_THRESHOLD) -> Column:
    """Row predicate: keep every non-vega row and the vega rows that qualify."""
    return ~is_measure(VEGA) | F.coalesce(qualifying_vega(mode, threshold), F.lit(False))


def null_safe_key_columns(df_types: dict[str, str], keys=TRADE_KEYS,
                          prefix: str = "_k") -> dict[str, Column]:
    """Non-null stand-ins for ``keys``: a filled value and an is-null flag per key.

    Equality on these columns is null-safe equality on the keys, and a
    grouping on them is partitioned exactly as a join on them needs, so a
    distinct set of keys joins back without another shuffle.
    """
    cols = {}
    for k in keys:
        filler = F.lit("") if df_types[k] == "string" else F.lit(0).cast(df_types[k])
        cols[f"{prefix}_{k}_null"] = F.col(k).isNull()
        cols[f"{prefix}_{k}"] = F.coalesce(F.col(k), filler)
    return cols


def null_safe_equal(left: list[Column], right: list[Column]) -> Column:
    """Conjunction of ``<=>`` tests; Spark plans it as a hashable equi-join."""
    cond = None
    for lcol, rcol in zip(left, right, strict=True):
        term = lcol.eqNullSafe(rcol)
        cond = term if cond is None else cond & term
    return cond
