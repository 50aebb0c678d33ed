"""Delta netting and optionality screen on small hand-built trades."""

import math

import pytest

from riskbook.operators import sensitivities as sens
from riskbook.sources.schemas import TRADES

NAN = float("nan")

# Small invented book: ties at the 8th decimal, a null currency, repeated
# curvature rows, a vega exactly at the bound, a NaN vega and odd measures.
ROWS = [
    (1, "EUR", "DELTA", 0.0000001, 1),
    (1, "EUR", "DELTA", 0.00000015, 1),
    (1, "EUR", "VEGA", -0.0001, 1),
    (1, "EUR", "CURVATURE", 10.0, 1),
    (1, "EUR", "CURVATURE", 10.0, 1),
    (1, "USD", "CURVATURE", 20.0, 1),
    (2, "EUR", "VEGA", 0.0, 2),
    (2, "EUR", "CURVATURE", 30.0, 2),
    (3, "EUR", "VEGA", 0.00005, 3),
    (3, "EUR", "VEGA", 0.00005, 3),
    (3, "EUR", "CURVATURE", 40.0, 3),
    (4, "EUR", "VEGA", 5.0, 4),
    (4, "EUR", "VEGA", -5.0, 4),
    (4, "EUR", "CURVATURE", 50.0, 4),
    (5, "EUR", "VEGA", 1.0, 5),
    (6, None, "DELTA", 0.00000035, 6),
    (6, None, "VEGA", 1.0, 6),
    (6, None, "CURVATURE", 60.0, 6),
    (7, "EUR", "VEGA", NAN, 7),
    (7, "EUR", "CURVATURE", 70.0, 7),
    (8, "eur", "delta", 1.0, 8),
    (8, "eur", "CURVATURE ", 1.0, 8),
    (None, "EUR", "DELTA", 2.0, None),
    (9, "EUR", "DELTA", None, 9),
    (9, "EUR", "CURVATURE", 90.0, 9),
    (10, "EUR", "DELTA", 1.0, 10),
    (10, "EUR", "DELTA", NAN, 10),
    (11, "EUR", None, 3.0, 11),
]


@pytest.fixture
def trades(spark):
    return spark.createDataFrame(ROWS, TRADES)


def amounts(df):
    return sorted(r["amount"] for r in df.collect())


def test_delta_sum_rounds_half_even_and_keeps_null_keys(trades):
    got = {(r["tradeid"], r["currency"]): r["delta_sum"] for r in sens.delta_sum(trades).collect()}
    assert got[(1, "EUR")] == 0.0000002
    assert got[(6, None)] == 0.0000004
    assert got[(None, "EUR")] == 2.0
    assert got[(9, "EUR")] is None
    assert math.isnan(got[(10, "EUR")])
    assert (8, "eur") not in got


def test_curvature_with_delta_drops_null_keys_and_keeps_repeats(trades):
    out = sens.curvature_with_delta(trades)
    assert amounts(out) == [10.0, 10.0, 90.0]
    assert out.columns == ["tradeid", "currency", "measure", "amount", "productid", "delta_sum"]


def test_curvature_without_delta_partitions_curvature(trades):
    with_delta = sens.curvature_with_delta(trades).count()
    without = sens.curvature_without_delta(trades).count()
    assert with_delta + without == sens.curvature_rows(trades).count()


@pytest.mark.parametrize("mode, expected", [
    ("present", [10.0, 10.0, 30.0, 40.0, 50.0, 60.0, 70.0]),
    ("nonzero", [10.0, 10.0, 40.0, 50.0, 60.0, 70.0]),
    ("threshold", [10.0, 10.0, 50.0, 60.0]),
])
def test_curvature_with_vega_modes(trades, mode, expected):
    assert amounts(sens.curvature_with_vega(trades, mode)) == expected


def test_screen_modes_nest(spark, small_tables):
    from riskbook.sources.tables import read_trades
    t = read_trades(spark, small_tables)
    thr, nz, pres = (set(map(tuple, sens.curvature_with_vega(t, m).collect()))
                     for m in ("threshold", "nonzero", "present"))
    assert thr <= nz <= pres


def test_vega_filters(trades):
    kept_nonzero = sens.vega_filter(trades, "nonzero")
    assert kept_nonzero.count() == len(ROWS) - 1
    kept_threshold = sens.vega_filter(trades, "threshold")
    assert kept_threshold.count() == len(ROWS) - 4


def test_vega_without_curvature(trades):
    got = {(r["tradeid"], r["currency"]): r["n_vega"]
           for r in sens.vega_without_curvature(trades).collect()}
    assert got == {(5, "EUR"): 1}


def test_quarantine_first_fault_wins(trades):
    bad, clean = sens.split_quarantine(trades)
    reasons = sorted((r["tradeid"] or -1, r["reason"]) for r in bad.collect())
    assert reasons == [(-1, "null_tradeid"), (7, "bad_amount"), (8, "bad_measure"),
                       (8, "bad_measure"), (9, "bad_amount"), (10, "bad_amount"),
                       (11, "bad_measure")]
    assert bad.count() + clean.count() == len(ROWS)


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    from riskbook.sources.tables import read_trades
    t = read_trades(spark, small_tables)
    a = set(map(tuple, sens.delta_sum(t).collect()))
    b = set(map(tuple, sens.delta_sum(t.repartition(7, "amount")).collect()))
    assert a == b


def test_merging_partials_equals_whole(spark, small_tables):
    from riskbook.sources.tables import read_trades
    t = read_trades(spark, small_tables)
    first, second = t.randomSplit([0.3, 0.7], seed=3)
    merged = sens.combine_net_delta_parts(sens.net_delta_parts(first), sens.net_delta_parts(second))
    got = set(map(tuple, merged.select("tradeid", "currency", sens.net_delta_value()).collect()))
    assert got == set(map(tuple, sens.delta_sum(t).collect()))


def test_net_delta_by_currency(trades):
    got = {r["currency"]: (r["n_rows"], r["delta_sum"]) for r in sens.net_delta_by_currency(trades).collect()}
    assert got[None] == (1, 0.0000004)
    assert got["EUR"][0] == 6 and math.isnan(got["EUR"][1])


@pytest.mark.parametrize("operator", ["curvature_with_delta", "curvature_without_delta",
                                      "curvature_with_vega", "screened_curvature_with_delta"])
def test_salting_hot_trades_changes_nothing(spark, small_tables, operator):
    from riskbook.operators.skew import HotKeySplit
    from riskbook.sources.tables import read_trades
    t = read_trades(spark, small_tables)
    fn = getattr(sens, operator)
    salted = fn(t, split=HotKeySplit(min_rows=5, max_keys=20, rows_per_bucket=1, buckets=4))
    assert sorted(map(repr, salted.collect())) == sorted(map(repr, fn(t).collect()))


def test_net_delta_by_underlying_moves_derivative_risk(spark, trades):
    from riskbook.sources.schemas import PRODUCTS
    # Invented master: product 1 is a derivative on 6, product 10 a
    # derivative with no underlying id; products 2 to 9 are absent.
    products = spark.createDataFrame([(1, "DER", 20300101, "DER_ACTION", 6, "ACTION", None),
                                      (6, "EQ", 20300101, "ACTION", None, None, None),
                                      (10, "DER", 20300101, "DER_ACTION", None, None, None)],
                                     PRODUCTS)
    got = {(r["underlying_id"], r["currency"]): (r["n_rows"], r["delta_sum"])
           for r in sens.net_delta_by_underlying(trades, products).collect()}
    # Product 1's EUR deltas (0.00000025) land on 6, beside 6's own null-currency one.
    assert got[(6, "EUR")] == (2, 0.0000002)
    assert got[(6, None)] == (1, 0.0000004)
    assert got[(None, "EUR")] == (1, 2.0)
    assert got[(9, "EUR")] == (1, None)
    assert got[(10, "EUR")][0] == 2 and math.isnan(got[(10, "EUR")][1])
    assert set(got) == {(6, "EUR"), (6, None), (None, "EUR"), (9, "EUR"), (10, "EUR")}


def test_huge_finite_delta_is_summed_as_double(spark):
    rows = [(1, "EUR", "DELTA", 1e31, 5), (1, "EUR", "DELTA", 1.0, 5), (2, "EUR", "DELTA", 0.5, 5)]
    trades = spark.createDataFrame(rows, "tradeid long, currency string, measure string, amount double, productid long")
    from riskbook.operators.sensitivities import delta_sum
    assert {r["tradeid"]: r["delta_sum"] for r in delta_sum(trades).collect()} == {1: 1e31, 2: 0.5}
