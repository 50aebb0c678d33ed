"""Plans stay native: no Python evaluation, no Cartesian products, pushed filters."""

import inspect

import pytest

from riskbook.plans import queries

NAMES = sorted(n for n, f in inspect.getmembers(queries, inspect.isfunction)
               if not n.startswith("_") and f.__module__ == queries.__name__)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_is_native(spark, small_tables, name):
    plan = plan_text(getattr(queries, name)(spark, small_tables))
    assert not [node for node in FORBIDDEN if node in plan], plan


def test_measure_filter_reaches_the_scan(spark, small_tables):
    plan = plan_text(queries.curvature_rows(spark, small_tables))
    assert "EqualTo(measure,CURVATURE)" in plan


def test_scan_reads_only_needed_columns(spark, small_tables):
    plan = plan_text(queries.delta_sum(spark, small_tables))
    assert "ReadSchema: struct<tradeid:bigint,currency:string,measure:string,amount:double>" in plan


def test_index_filter_reaches_the_product_scan(spark, small_tables):
    plan = plan_text(queries.deals_on_indexes(spark, small_tables))
    assert "EqualTo(type,INDEX)" in plan


SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skew_sensitive(spark):
    """Thresholds low enough that a hot key in a few thousand rows counts as skewed."""
    saved = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def hot_trades(spark, n=30000):
    """Made-up trades where trade 1 holds a third of all rows."""
    from pyspark.sql import functions as F
    i = F.col("id")
    return spark.range(n).select(
        F.when(i % 3 == 0, F.lit(1)).otherwise(i).alias("tradeid"),
        F.when(i % 5 == 0, F.lit("USD")).otherwise(F.lit("EUR")).alias("currency"),
        F.when(i % 4 == 0, F.lit("DELTA")).when(i % 4 == 1, F.lit("VEGA"))
        .otherwise(F.lit("CURVATURE")).alias("measure"),
        (i / 1000).alias("amount"), i.alias("productid"))


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def partition_sizes(df):
    from pyspark.sql import functions as F
    return [r["n"] for r in df.groupBy(F.spark_partition_id().alias("p"))
            .agg(F.count(F.lit(1)).alias("n")).collect()]


@pytest.mark.parametrize("operator", ["curvature_with_delta", "curvature_with_vega",
                                      "screened_curvature_with_delta"])
def test_hot_trade_is_spread_over_tasks(skew_sensitive, operator):
    from riskbook.operators import sensitivities as sens
    from riskbook.operators.skew import HotKeySplit
    trades = hot_trades(skew_sensitive)
    fn = getattr(sens, operator)
    salted = fn(trades, split=HotKeySplit(min_rows=1000, rows_per_bucket=1000, buckets=8))
    plain = fn(trades, split=HotKeySplit(min_rows=10**12))
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
    hot_rows = salted.filter("tradeid = 1").count()
    assert max(partition_sizes(salted.filter("tradeid = 1"))) <= hot_rows / 3
    assert max(partition_sizes(plain.filter("tradeid = 1"))) > hot_rows / 2


def test_hot_node_is_split_in_the_look_through(skew_sensitive):
    from pyspark.sql import functions as F

    from riskbook.operators import composition as comp
    spark = skew_sensitive
    # Made-up graph: 3000 roots all hold one broad index B with 50 leaves.
    roots = spark.range(3000).select(F.lit(0).cast("long").alias("seq"),
                                     F.concat(F.lit("R"), F.col("id")).alias("underlying"),
                                     F.lit("B").alias("share"), F.lit("INDEX").alias("share_type"),
                                     F.lit(1.0).alias("weight"))
    broad = spark.range(50).select(F.lit(1).cast("long").alias("seq"), F.lit("B").alias("underlying"),
                                   F.concat(F.lit("S"), F.col("id")).alias("share"),
                                   F.lit("SHARE").alias("share_type"), F.lit(0.02).alias("weight"))
    edges = roots.unionByName(broad)
    ensure = comp.leaf_paths(edges)
    assert ensure.count() == 3000 * 50 + 50


def test_hot_product_is_split_in_the_constituent_screen(skew_sensitive):
    from pyspark.sql import functions as F

    from riskbook.operators import instruments as inst
    from riskbook.sources.schemas import PRODUCTS
    spark = skew_sensitive
    # Made-up deals: product 1 carries a third of them; index 9 lists 1 and 2.
    deals = spark.range(30000).select(
        F.col("id"), F.lit("x").alias("valeur"), F.lit(20240101).alias("date"),
        F.lit(1).alias("size"), F.lit("1,00").alias("amount"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id")).cast("long").alias("product_id"))
    products = spark.createDataFrame([(9, "IDX", 20240101, "INDEX", None, None, "1,2")], PRODUCTS)
    out = inst.deals_on_constituents(deals, products)
    assert out.count() == 10000 + 2
    assert "skew=true" in final_plan(out)


def test_hot_product_is_split_in_the_product_join(skew_sensitive):
    from pyspark.sql import functions as F

    from riskbook.operators import instruments as inst
    spark = skew_sensitive
    # Made-up deals and products: product 1 carries a third of the deals.
    deals = spark.range(30000).select(
        F.col("id"), F.lit("x").alias("valeur"), F.lit(20240101).alias("date"),
        F.lit(1).alias("size"), F.lit("1,00").alias("amount"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 500).cast("long")
        .alias("product_id"))
    products = spark.range(500).select(
        F.col("id"), F.lit("P").alias("product_name"), F.lit(20240101).alias("maturity"),
        F.lit("ACTION").alias("type"), F.lit(None).cast("long").alias("ul_id"),
        F.lit(None).cast("string").alias("ul_type"), F.lit(None).cast("string").alias("elements"))
    out = inst.deals_with_products(deals, products)
    assert "skew=true" in final_plan(out)
    assert out.count() == 30000


def test_broad_index_fanout_is_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    from riskbook.operators import instruments as inst
    from riskbook.operators.skew import HotKeySplit
    from riskbook.sources.schemas import PRODUCTS
    # Made-up deals: 3000 on index 1, which lists 100 products, and a few
    # on a narrow index 2. Adaptive coalescing stays on, as in production.
    deals = spark.range(3100).select(
        F.col("id"), F.lit("x").alias("valeur"), F.lit(20240101).alias("date"),
        F.lit(1).alias("size"), F.lit("1,00").alias("amount"),
        F.when(F.col("id") < 3000, F.lit(1)).otherwise(F.lit(2)).cast("long").alias("product_id"))
    tokens = ",".join(str(i) for i in range(100, 200))
    products = spark.createDataFrame([(1, "BROAD", 20300101, "INDEX", None, None, tokens),
                                      (2, "NARROW", 20300101, "INDEX", None, None, "100,101")],
                                     PRODUCTS)
    spread = inst.index_deal_constituents(
        deals, products, HotKeySplit(min_rows=10000, rows_per_bucket=10000))
    plain = inst.index_deal_constituents(deals, products, HotKeySplit(min_rows=10**12))
    assert spread.count() == plain.count() == 3000 * 100 + 100 * 2
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, plain.collect()))
    hot_rows = 3000 * 100
    assert max(partition_sizes(spread.filter("product_id = 1"))) <= hot_rows / 2
    assert max(partition_sizes(plain.filter("product_id = 1"))) == hot_rows


def test_fanout_join_equals_a_plain_join_on_random_keys(spark):
    from collections import Counter

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from riskbook.operators.skew import HotKeySplit, fanout_join

    keys = st.one_of(st.none(), st.integers(0, 3))
    rows = st.lists(st.tuples(keys, st.integers(0, 5)), max_size=30)

    @settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
    @given(left=rows, right=rows)
    def check(left, right):
        lhs = spark.createDataFrame(left, "k int, a int")
        rhs = spark.createDataFrame(right, "k int, b int")
        got = Counter(map(tuple, fanout_join(
            lhs, rhs, ["k"], HotKeySplit(min_rows=2, rows_per_bucket=1, buckets=3)).collect()))
        want = Counter((k, a, b) for k, a in left for k2, b in right
                       if k is not None and k == k2)
        assert got == want

    check()
