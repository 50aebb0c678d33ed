"""Deal exposure to leaf shares through an index key, against hand-computed paths."""

from decimal import Decimal

import pytest
from pyspark.sql import types as T

from riskbook.operators import exposure
from riskbook.sources.schemas import DEALS, PRODUCTS

# Invented composition: IXA holds S1 directly and again through IXB, so S1
# is reached by two paths; IXC is flat; IXD holds nothing.
EDGES = [
    (1, "IXA", "S1", "SHARE", 0.5),
    (2, "IXA", "IXB", "INDEX", 0.5),
    (3, "IXB", "S1", "SHARE", 0.4),
    (4, "IXB", "S2", None, 0.6),
    (5, "IXC", "S3", "SHARE", 1.0),
]
EDGE_SCHEMA = "seq bigint, underlying string, share string, share_type string, weight double"
# Invented products: 12 is no index, 13 is an index with no key, 14 is keyed
# to a node that holds nothing.
PRODUCTS_ROWS = [
    (10, "IDX A", 20300101, "INDEX", None, None, "11"),
    (11, "IDX C", 20300101, "INDEX", None, None, "12"),
    (12, "EQ", 20300101, "ACTION", None, None, None),
    (13, "IDX X", 20300101, "INDEX", None, None, None),
    (14, "IDX D", 20300101, "INDEX", None, None, None),
]
KEY = [(10, "IXA"), (10, "IXA"), (11, "IXC"), (12, "IXB"), (14, "S9")]
# Invented deals: deal 1 is re-sent; deal 2 has an unreadable amount.
DEALS_ROWS = [
    (1, "a", 20240105, 2, "100,00", 10),
    (1, "a", 20240105, 2, "100,00", 10),
    (2, "b", 20240105, 3, "N/A", 11),
    (3, "c", 20240105, 4, "5,00", 12),
    (4, "d", 20240105, 5, "6,00", 13),
    (5, "e", 20240105, 6, "7,00", None),
    (6, "f", 20240105, 7, "8,00", 14),
]


@pytest.fixture
def book(spark):
    key = spark.createDataFrame(KEY, "product_id bigint, node string")
    return (spark.createDataFrame(DEALS_ROWS, DEALS), spark.createDataFrame(PRODUCTS_ROWS, PRODUCTS),
            key, spark.createDataFrame(EDGES, EDGE_SCHEMA))


def test_each_deal_once_per_leaf(book):
    rows = exposure.index_deal_share_exposure(*book).collect()
    got = {(r["deal_id"], r["share"]): r for r in rows}
    assert sorted(got) == [(1, "S1"), (1, "S2"), (2, "S3")]
    s1, s2, s3 = got[(1, "S1")], got[(1, "S2")], got[(2, "S3")]
    assert s1["node"] == "IXA" and s1["share_type"] == "SHARE"
    assert s1["weight"] == pytest.approx(0.7) and s2["weight"] == pytest.approx(0.3)
    assert s2["share_type"] is None
    assert s1["amount"] == Decimal("100.00")
    assert s1["exposure"] == pytest.approx(70.0) and s2["exposure"] == pytest.approx(30.0)
    assert s1["share_size"] == pytest.approx(1.4)
    assert s3["amount"] is None and s3["exposure"] is None and s3["share_size"] == 3.0


def test_book_exposure_per_share_sums_the_deal_rows(book):
    rows = {r["share"]: r for r in exposure.share_exposure_by_share(*book).collect()}
    assert sorted(rows) == ["S1", "S2", "S3"]
    assert rows["S1"]["notional_exposure"] == pytest.approx(70.0)
    assert rows["S2"]["size_exposure"] == pytest.approx(0.6)
    assert rows["S3"]["notional_exposure"] is None and rows["S3"]["n_products"] == 1


def test_salting_changes_nothing(book):
    from riskbook.operators.skew import HotKeySplit
    plain = exposure.index_deal_share_exposure(*book).collect()
    salted = exposure.index_deal_share_exposure(
        *book, split=HotKeySplit(min_rows=1, rows_per_bucket=1, buckets=3)).collect()
    assert sorted(map(repr, plain)) == sorted(map(repr, salted))


def test_key_schema_is_used_by_name(spark, book):
    deals, products, _, edges = book
    key = spark.createDataFrame([("IXC", 11)], T.StructType([
        T.StructField("node", T.StringType()), T.StructField("product_id", T.LongType())]))
    rows = exposure.index_deal_share_exposure(deals, products, key, edges).collect()
    assert [(r["deal_id"], r["share"]) for r in rows] == [(2, "S3")]


def test_book_exposure_equals_the_sum_of_deal_rows(spark, small_tables):
    from pyspark.sql import functions as F

    from riskbook.sources.tables import read_composition, read_deals, read_products
    deals, products = read_deals(spark, small_tables), read_products(spark, small_tables)
    edges = read_composition(spark, small_tables)
    # Made-up key: every index product is linked to the first parent node.
    first = edges.agg(F.min("underlying")).first()[0]
    key = products.filter(F.col("type") == "INDEX").select(
        F.col("id").alias("product_id"), F.lit(first).alias("node"))
    per_deal = {r["share"]: r["total"] for r in
                exposure.index_deal_share_exposure(deals, products, key, edges)
                .groupBy("share").agg(F.sum("exposure").alias("total")).collect()}
    book = {r["share"]: r["notional_exposure"] for r in
            exposure.share_exposure_by_share(deals, products, key, edges).collect()}
    assert per_deal.keys() == book.keys() and per_deal
    for share, total in per_deal.items():
        assert (total is None and book[share] is None) or \
            abs(total - book[share]) <= 1e-6 * max(1.0, abs(total))


def test_deltas_reach_shares_through_derivatives_and_indexes(spark):
    products = spark.createDataFrame([(1, None), (2, 1), (3, None)], "id long, ul_id long")
    nodes = spark.createDataFrame([(1, "IX"), (3, "S2")], "product_id long, node string")
    trades = spark.createDataFrame(
        [(7, "EUR", "DELTA", 10.0, 2), (7, "EUR", "DELTA", float("nan"), 2), (8, "EUR", "DELTA", 1.0, 3),
         (8, "EUR", "VEGA", 5.0, 3), (9, None, "DELTA", 4.0, 99)],
        "tradeid long, currency string, measure string, amount double, productid long")
    look = spark.createDataFrame([("IX", "S1", 0.75), ("IX", "S2", 0.25)], "underlying string, share string, weight double")
    got = exposure.share_deltas(exposure.node_deltas(trades, products, nodes), look).collect()
    assert {tuple(r) for r in got} == {("S1", "EUR", 7.5), ("S2", "EUR", 3.5), (None, None, 4.0)}
