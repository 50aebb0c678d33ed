"""The four whole jobs: what they write, reruns, and failing early."""

import pytest
from test_composition import EDGES

from riskbook.operators import composition as comp
from riskbook.operators import sensitivities as sens
from riskbook.operators.iteration import GraphCycleError
from riskbook.plans import jobs
from riskbook.sources.tables import read_deals, read_products, read_trades


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_look_through_job_reruns_to_the_same_table(spark, scratch):
    raw = spark.createDataFrame(
        [(s, u, c, t, w) for s, u, c, t, w in EDGES],
        "seq long, UNDERLYING string, share string, sharetype string, weight double")
    first = rows(jobs.look_through_job(raw, scratch).look_through)
    again = jobs.look_through_job(raw, scratch)
    assert rows(again.look_through) == first
    assert len(first) == len({(r[0], r[1]) for r in first})
    assert rows(again.node_catalog) == rows(comp.node_catalog(
        spark.createDataFrame(EDGES, "seq long, underlying string, share string, "
                                     "share_type string, weight double")))


def test_look_through_job_fails_before_writing(spark, scratch):
    cyclic = spark.createDataFrame(EDGES + [(11, "I3", "I1", "INDEX", 0.1)],
                                   "seq long, underlying string, share string, "
                                   "sharetype string, weight double")
    with pytest.raises(GraphCycleError):
        jobs.look_through_job(cyclic, f"{scratch}/out")
    with pytest.raises(Exception):
        spark.read.parquet(f"{scratch}/out/look_through").count()


def test_delta_netting_job(spark, small_tables, scratch):
    trades = read_trades(spark, small_tables)
    result = jobs.delta_netting(trades, scratch)
    assert rows(result.net_delta) == rows(sens.delta_sum(trades))
    assert rows(result.curvature_with_delta) == rows(sens.curvature_with_delta(trades))
    counts = dict(map(tuple, result.row_counts.collect()))
    assert counts == {"delta_sum": result.net_delta.count(),
                      "curvature_with_delta": result.curvature_with_delta.count()}


def test_optionality_screen_threshold_is_a_parameter(spark, small_tables, scratch):
    trades = read_trades(spark, small_tables)
    loose = jobs.optionality_screen(trades, f"{scratch}/a", threshold=1e-9).count()
    strict = jobs.optionality_screen(trades, f"{scratch}/b", threshold=1.0).count()
    assert strict <= jobs.optionality_screen(trades, f"{scratch}/c").count() <= loose


def test_deal_enrichment_job_conforms_missing_columns(spark, small_tables, scratch):
    deals = read_deals(spark, small_tables)
    products = spark.read.parquet(f"{small_tables}/products.parquet").drop("ul_type")
    result = jobs.deal_enrichment(deals, products, scratch)
    assert result.deals_with_underlying.count() == 0
    full = jobs.deal_enrichment(deals, read_products(spark, small_tables), f"{scratch}/full")
    assert result.index_deal_detail.count() == full.index_deal_detail.count()
    assert full.deals_with_underlying.count() > 0
    assert result.constituent_ids.count() == full.constituent_ids.count()


def test_quarantine_job_splits_every_row(spark, small_tables, scratch):
    trades = read_trades(spark, small_tables)
    bad, clean = jobs.quarantine_trades(trades, scratch)
    assert bad.count() + clean.count() == trades.count()


def test_job_reruns_add_versions_and_keep_the_old_ones(spark, small_tables, scratch):
    import os

    from riskbook.sources.snapshots import SnapshotTable
    trades = read_trades(spark, small_tables)
    jobs.optionality_screen(trades, scratch, threshold=1.0)
    jobs.optionality_screen(trades, scratch)
    versions = sorted(d for d in os.listdir(scratch) if d.startswith("v="))
    assert len(versions) == 2
    latest = SnapshotTable(spark, scratch).read("screened")
    assert rows(latest) == rows(sens.curvature_with_vega(trades))
    first = spark.read.parquet(f"{scratch}/{versions[0]}/screened")
    assert rows(first) == rows(sens.curvature_with_vega(trades, threshold=1.0))


def test_netting_job_counts_no_rows_of_an_empty_book(spark, small_tables, scratch):
    result = jobs.delta_netting(read_trades(spark, small_tables).limit(0), scratch)
    assert dict(map(tuple, result.row_counts.collect())) == {"delta_sum": 0, "curvature_with_delta": 0}
