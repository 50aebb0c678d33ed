"""Hot-key helpers: which keys are hot, how far they spread, and equal results."""

from pyspark.sql import functions as F

from riskbook.operators import skew


def test_salt_count_grows_with_rows_within_bounds(spark):
    # Made-up per-key row counts.
    counts = spark.createDataFrame([(1, 10), (2, 95), (3, 1000), (4, 9)], "k int, n long")
    split = skew.HotKeySplit(min_rows=10, max_keys=10, rows_per_bucket=10, buckets=50)
    got = {r["k"]: r["_buckets"] for r in skew.hot_keys(counts, ["k"], "n", split).collect()}
    assert got == {1: 2, 2: 10, 3: 50}


def test_hot_key_list_is_capped_largest_first(spark):
    counts = spark.createDataFrame([(k, 100 * k) for k in range(1, 8)], "k int, n long")
    split = skew.HotKeySplit(min_rows=1, max_keys=3, rows_per_bucket=1000, buckets=4)
    assert sorted(r["k"] for r in skew.hot_keys(counts, ["k"], "n", split).collect()) == [5, 6, 7]


def test_salted_rows_meet_one_copy_each(spark):
    rows = spark.createDataFrame([(1, i) for i in range(40)] + [(2, 0), (None, 1)], "k int, v int")
    groups = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, g string")
    counts = rows.groupBy("k").count()
    split = skew.HotKeySplit(min_rows=10, rows_per_bucket=5, buckets=8)
    hot = skew.hot_keys(counts, ["k"], "count", split)
    joined = (skew.salt_rows(rows, ["k"], hot, split, ["k", "v"])
              .join(skew.spread_rows(groups, ["k"], hot, split), ["k", skew.SALT])
              .drop(skew.SALT))
    assert sorted(map(tuple, joined.collect())) == sorted(
        map(tuple, rows.join(groups, "k").select("k", "v", "g").collect()))


def test_widest_key_and_the_join_it_picks(spark):
    left = spark.createDataFrame([(1, i) for i in range(30)] + [(2, 0)], "k int, a int")
    right = spark.createDataFrame([(1, j) for j in range(20)] + [(3, 0)], "k int, b int")
    assert skew.widest_key(left, right, ["k"]) == 600
    assert skew.widest_key(left.filter("k = 2"), right, ["k"]) == 0
    spread = skew.join_spreading_wide_keys(left, right, ["k"],
                                           skew.HotKeySplit(min_rows=100, rows_per_bucket=50))
    assert spread.count() == 600
    assert sorted(map(tuple, spread.collect())) == sorted(
        map(tuple, left.join(right, "k").collect()))


def test_a_share_held_by_a_third_of_all_parents_spreads_over_tasks(spark):
    # Invented edges: every third one names the same share.
    edges = spark.range(9000).selectExpr("concat('S', if(id % 3 = 0, 0, id)) AS share", "id AS parent")
    known = edges.select("share").distinct().selectExpr("share", "length(share) AS size")
    split = skew.HotKeySplit(min_rows=1000, rows_per_bucket=100)
    usual = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:  # shuffled on both sides, as large tables are
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        largest = lambda df: max(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())
        assert largest(edges.join(known, "share", "inner")) > 4000
        spread = skew.spread_lookup(edges, known, ["share"], "inner", split)
        assert largest(spread) < 3200
        assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, edges.join(known, "share", "inner").collect()))
    finally:
        for k, v in usual.items():
            spark.conf.set(k, v)
