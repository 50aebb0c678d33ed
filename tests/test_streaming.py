"""Streams over sensitivity and deal files, stopped and restarted."""

import os

import pyarrow.parquet as pq

from riskbook.operators import instruments as inst
from riskbook.operators import sensitivities as sens
from riskbook.sources.tables import read_deals, read_products, read_trades
from riskbook.streaming import jobs
from riskbook.streaming.sources import deals_stream, trades_stream


def rows(df):
    return sorted(map(lambda r: tuple("NaN" if v != v else v for v in r), df.collect()),
                  key=repr)


def land(df, folder, name, parts):
    """Deliver ``df`` as ``parts`` single files named ``<name>-<i>.parquet``."""
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(df.randomSplit([1.0] * parts, seed=5)):
        pq.write_table(part.toArrow(), f"{folder}/{name}-{i}.parquet")


def run_twice(spark, trades, scratch, start):
    """Land half the files, run, land the rest, restart from the checkpoint."""
    landing = f"{scratch}/landing"
    halves = trades.randomSplit([0.5, 0.5], seed=9)
    land(halves[0], landing, "trades-a", 2)
    start(trades_stream(spark, landing, "trades-*.parquet", 1)).awaitTermination()
    land(halves[1], landing, "trades-b", 2)
    start(trades_stream(spark, landing, "trades-*.parquet", 1)).awaitTermination()


def test_delta_sum_stream_restarts_without_double_counting(spark, small_tables, scratch):
    trades = read_trades(spark, small_tables)
    run_twice(spark, trades, scratch,
              lambda s: jobs.delta_sum_stream(s, f"{scratch}/table", f"{scratch}/ck"))
    assert rows(jobs.read_delta_sum_table(spark, f"{scratch}/table")) == rows(sens.delta_sum(trades))


def test_curvature_with_vega_stream_late_vegas(spark, small_tables, scratch):
    trades = read_trades(spark, small_tables)
    run_twice(spark, trades, scratch,
              lambda s: jobs.curvature_with_vega_stream(s, f"{scratch}/out", f"{scratch}/ck"))
    assert rows(spark.read.parquet(f"{scratch}/out")) == rows(sens.curvature_with_vega(trades))


def test_curvature_with_delta_stream(spark, small_tables, scratch):
    trades = read_trades(spark, small_tables)
    run_twice(spark, trades, scratch,
              lambda s: jobs.curvature_with_delta_stream(s, f"{scratch}/table", f"{scratch}/ck"))
    got = jobs.read_curvature_with_delta_table(spark, f"{scratch}/table")
    assert rows(got) == rows(sens.curvature_with_delta(trades))


def test_deals_stream(spark, small_tables, scratch):
    deals, products = read_deals(spark, small_tables), read_products(spark, small_tables)
    landing = f"{scratch}/landing"
    land(deals, landing, "deals", 3)
    for _ in range(2):
        jobs.deals_with_products_stream(deals_stream(spark, landing, "deals*.parquet", 1),
                                        products, f"{scratch}/out",
                                        f"{scratch}/ck").awaitTermination()
    assert rows(spark.read.parquet(f"{scratch}/out")) == rows(inst.deals_with_products(deals, products))


def test_curvature_with_vega_stream_salts_only_hot_keys(spark, small_tables, scratch):
    from riskbook.operators.skew import HotKeySplit
    trades = read_trades(spark, small_tables)
    # Low bounds so that the busiest groups of the small tables count as hot.
    hot = jobs.stream_hot_keys(trades, split=HotKeySplit(min_rows=3, rows_per_bucket=2, buckets=5))
    assert hot.count() > 0
    run_twice(spark, trades, scratch,
              lambda s: jobs.curvature_with_vega_stream(s, f"{scratch}/out", f"{scratch}/ck",
                                                        hot=hot))
    assert rows(spark.read.parquet(f"{scratch}/out")) == rows(sens.curvature_with_vega(trades))


def test_streams_read_a_table_of_several_files(spark, small_tables, tmp_path):
    from riskbook.plans import queries
    spark.read.parquet(f"{small_tables}/trades.parquet").repartition(3).write.parquet(f"{tmp_path}/trades.parquet")
    parts = queries.curvature_with_delta_stream(spark, str(tmp_path))
    whole = queries.curvature_with_delta(spark, small_tables).select(*parts.columns)
    assert parts.count() == whole.count() and parts.exceptAll(whole).isEmpty()


def test_two_streams_into_one_table_lose_nothing(spark, small_tables, tmp_path):
    from riskbook.streaming import jobs
    from riskbook.streaming.sources import trades_stream
    for run in ("first", "second"):
        stream = trades_stream(spark, f"{small_tables}/trades.parque[t]", "*.parquet")
        jobs.curvature_with_delta_stream(stream, f"{tmp_path}/table", f"{tmp_path}/{run}").awaitTermination()
    once = spark.read.parquet(f"{small_tables}/trades.parquet").filter(
        "measure = 'CURVATURE' AND tradeid IS NOT NULL AND currency IS NOT NULL").count()
    stored = jobs.NetDeltaTable(spark, f"{tmp_path}/table").table.read_appended("curvature")
    assert stored.count() == 2 * once


def test_screen_stream_repeats_no_rows_when_its_last_batch_runs_again(spark, small_tables, scratch):
    trades = read_trades(spark, small_tables)
    run_twice(spark, trades, scratch,
              lambda s: jobs.curvature_with_vega_stream(s, f"{scratch}/out", f"{scratch}/ck"))
    last = max(int(name) for name in os.listdir(f"{scratch}/ck/commits") if name.isdigit())
    # As after a stop just before Spark noted the batch as done, with one file not moved yet.
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{scratch}/ck/commits/{name}")
    staged = max(os.listdir(f"{scratch}/out/_batches"))
    moved = set(os.listdir(f"{scratch}/out"))
    newest = max((n for n in moved if n.startswith("part-")), key=lambda n: os.path.getctime(f"{scratch}/out/{n}"))
    os.rename(f"{scratch}/out/{newest}", f"{scratch}/out/_batches/{staged}/screened/{newest}")
    stream = trades_stream(spark, f"{scratch}/landing", "trades-*.parquet", 1)
    jobs.curvature_with_vega_stream(stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    assert rows(spark.read.parquet(f"{scratch}/out")) == rows(sens.curvature_with_vega(trades))


def test_screen_stream_keeps_no_rows_in_memory(spark, small_tables, scratch):
    stream = trades_stream(spark, f"{small_tables}/trades.parque[t]", "*.parquet")
    query = jobs.curvature_with_vega_stream(stream, f"{scratch}/out", f"{scratch}/ck")
    query.awaitTermination()
    assert all(not progress["stateOperators"] for progress in query.recentProgress)
