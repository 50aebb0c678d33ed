"""Merging net deltas and refreshing the look-through in place."""

import math

from test_composition import EDGES, brute_force

from riskbook.operators import sensitivities as sens
from riskbook.operators.composition import look_through
from riskbook.plans.incremental import DealTable, LookThroughTable, NetDeltaTable
from riskbook.sources.schemas import COMPOSITION, TRADES
from riskbook.sources.tables import read_trades


def rows(df):
    return set(map(tuple, df.collect()))


def test_merge_equals_whole_and_is_idempotent(spark, small_tables, scratch):
    trades = read_trades(spark, small_tables)
    first, second = trades.randomSplit([0.6, 0.4], seed=11)
    table = NetDeltaTable(spark, f"{scratch}/net")
    assert table.merge(first, "b1")
    assert table.merge(second, "b2")
    before = rows(table.read())
    assert not table.merge(second, "b2")
    assert rows(table.read()) == before == rows(sens.delta_sum(trades))


def _lt(df):
    return {(r["underlying"], r["share"]): (r["share_type"], r["weight"]) for r in df.collect()}


def test_refresh_equals_full_look_through(spark, scratch):
    # The second delivery turns leaf S3 into an index, adds a new top-level
    # node, and re-declares S1 with a lower seq than before.
    later = [(20, "S3", "S5", "SHARE", 0.5), (21, "S3", "S6", "SHARE", 0.5),
             (22, "I5", "I1", "INDEX", 1.0), (0, "I9", "S1", "EQUITY", 1.0)]
    table = LookThroughTable(spark, f"{scratch}/lt")
    assert table.refresh(spark.createDataFrame(EDGES, COMPOSITION), "d1")
    assert table.refresh(spark.createDataFrame(later, COMPOSITION), "d2")
    got = _lt(table.read())
    want = brute_force(EDGES + later)
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k][1], want[k], rel_tol=1e-12) for k in want)
    assert {s: t for (_, s), (t, _) in got.items()}["S1"] == "EQUITY"
    assert not table.refresh(spark.createDataFrame(later, COMPOSITION), "d2")
    assert _lt(table.read()) == got


def test_snapshot_versions_never_overwrite(spark, scratch):
    import os

    from riskbook.sources.snapshots import SnapshotTable
    table = SnapshotTable(spark, f"{scratch}/snap")
    one = spark.createDataFrame([(1,)], "x int")
    two = spark.createDataFrame([(2,)], "x int")
    assert table.commit({"t": one}, "a", appended={"log": one})
    # A run that stops after writing a part leaves an uncommitted version.
    stopped = table.begin()
    table.write_part(stopped, "t", two)
    assert rows(table.read("t")) == {(1,)}
    assert table.commit({"t": two}, "b", appended={"log": two})
    assert table.latest()[0] > stopped
    assert os.path.isdir(f"{scratch}/snap/v={stopped:06d}/t")
    assert rows(table.read("t")) == {(2,)}
    assert rows(table.read_appended("log")) == {(1,), (2,)}
    assert not table.commit({"t": one}, "a")
    assert table.applied() == ["a", "b"]


def test_deals_are_taken_in_once_and_unreadable_ones_set_aside(spark, tmp_path):
    # Invented deliveries; deal 2 comes in both, and deal 1 twice in the first.
    names = DealTable.DELIVERED.names
    first = [("1", "a", "20140102", "5", " -12,5 ", "7"), ("1", "a", "20140102", "5", " -12,5 ", "7"),
             ("2", None, "20141231", "x", "3", None), ("3", "b", "20140230", "1", "1", "7")]
    second = [("2", None, "20141231", "x", "3", None), ("4", "c", "20150101", "1", "1.234,56", "7"),
              ("5", "c", "20150101", "1", "0.07", "8"), ("6", "c", "20150101", "1", "1\u2028", "8")]
    table = DealTable(spark, str(tmp_path / "deals"))
    deliver = lambda rows, name: table.take_in(spark.createDataFrame(rows, DealTable.DELIVERED), name)
    assert [deliver(first, "1"), deliver(second, "2"), deliver(second, "2")] == [True, True, False]
    got = {r["id"]: (str(r["date"]), r["size"], str(r["amount"]), r["product_id"]) for r in table.read().collect()}
    assert table.read().count() == 3 and got == {
        1: ("2014-01-02", 5, "-12.50", 7), 2: ("2014-12-31", None, "3.00", None), 5: ("2015-01-01", 1, "0.07", 8)}
    assert table.unreadable().columns == names
    assert sorted(r["id"] for r in table.unreadable().collect()) == ["3", "4", "6"]


def _files(folder):
    return {str(f): f.stat().st_mtime_ns for f in folder.rglob("*.parquet")}


def test_a_batch_rewrites_only_the_buckets_of_its_trades(spark, tmp_path):
    # Invented trades.
    trades = spark.createDataFrame([(i, "EUR", "DELTA", float(i), 1) for i in range(400)], TRADES)
    table = NetDeltaTable(spark, str(tmp_path / "net"), buckets=16)
    table.merge(trades, "b1")
    before, entry = _files(tmp_path), table.table._bucketed("net_delta")["held"]
    table.merge(spark.createDataFrame([(7, "EUR", "DELTA", 0.5, 1), (7, "USD", "VEGA", 1.0, 1)], TRADES), "b2")
    held = table.table._bucketed("net_delta")["held"]
    assert len(held) == 16 and sum(held[b] != entry[b] for b in held) == 1
    assert before.items() <= _files(tmp_path).items()  # nothing old was touched
    assert rows(table.read()) == {(i, "EUR", i + 0.5 * (i == 7)) for i in range(400)}


def test_a_corrected_run_replaces_the_trades_it_names(spark, tmp_path):
    nan = float("nan")
    # Invented runs.
    first = [(1, "EUR", "DELTA", 5.0, 1), (1, "USD", "DELTA", 2.0, 1), (1, None, "DELTA", 1.0, 1), (2, "EUR", "DELTA", 7.0, 1),
             (None, "EUR", "DELTA", 3.0, 1), (3, "EUR", "DELTA", nan, 1), (4, "EUR", "DELTA", 8.0, 1), (5, "CHF", "DELTA", None, 1)]
    second = [(1, "EUR", "DELTA", 5.0, 1), (1, None, "DELTA", 4.0, 1), (1, "JPY", "DELTA", 6.0, 1), (3, "EUR", "DELTA", nan, 1),
              (4, "EUR", "CURVATURE", 1.0, 1), (5, "EUR", "DELTA", None, 1)]
    table = NetDeltaTable(spark, str(tmp_path / "net"), buckets=4)
    table.merge(spark.createDataFrame(first, TRADES), "run-1")
    corrected = spark.createDataFrame(second, TRADES)
    assert [table.restate(corrected, "run-2"), table.restate(corrected, "run-2")] == [True, False]
    assert rows(table.changes("run-2")) == {(1, "USD", 2.0, None, "removed"), (1, None, 1.0, 4.0, "changed"),
                                            (1, "JPY", None, 6.0, "added"), (4, "EUR", 8.0, None, "removed")}
    got = {(r[0], r[1]): r[2] for r in table.read().collect()}
    assert math.isnan(got.pop((3, "EUR")))
    assert got == {(1, "EUR"): 5.0, (1, None): 4.0, (1, "JPY"): 6.0, (2, "EUR"): 7.0, (None, "EUR"): 3.0, (5, "EUR"): None}


def test_replaced_constituents_equal_a_full_rebuild(spark, scratch):
    # I2 loses a share and reweights another, I3 changes its only one; S1's first declaration goes.
    named = sorted({e[1] for e in EDGES})[1:3]
    later = [(100 + i, parent, share, "FUND", 0.25) for i, (parent, share) in enumerate([(named[0], "S1"), (named[0], "S77"), (named[1], "S78")])]
    table = LookThroughTable(spark, f"{scratch}/replaced")
    table.refresh(spark.createDataFrame(EDGES, COMPOSITION), "d1")
    assert table.replace(spark.createDataFrame(later, COMPOSITION), "d2")
    edges = spark.createDataFrame([e for e in EDGES if e[1] not in named] + later, COMPOSITION)
    want = _lt(look_through(edges))
    got = _lt(table.read())
    assert got.keys() == want.keys() and all(t == want[k][0] and math.isclose(w, want[k][1], rel_tol=1e-12) for k, (t, w) in got.items())
    assert not table.replace(spark.createDataFrame(later, COMPOSITION), "d2")
