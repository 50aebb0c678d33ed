"""Products and deals: token parsing, typed fields and lookups on built rows."""

import datetime
from decimal import Decimal

import pytest

from riskbook.operators import index_lists
from riskbook.operators import instruments as inst
from riskbook.sources.schemas import DEALS, PRODUCTS

# Invented product master: an index listing padded, empty, decimal and
# lettered tokens; a nested index; a derivative on a missing underlying;
# mis-typed indexes; and two indexes that list each other.
PRODUCTS_ROWS = [
    (1, "IDX ONE", 20250101, "INDEX", None, None, " 2,02,2.0,X3,,4,99,"),
    (2, "EQ TWO", 20250231, "ACTION", None, None, None),
    (3, "EQ THREE", 0, "ACTION", None, None, ""),
    (4, "IDX FOUR", 99999999, "INDEX", None, None, "3,5"),
    (5, "DER FIVE", None, "DER_ACTION", 2, "ACTION", None),
    (6, "DER SIX", 20240229, "DER_ACTION", 0, "ACTION", None),
    (7, "Idx seven", 20240101, "Index", None, None, "2"),
    (8, "IDX EIGHT", 20240101, "INDEX", None, None, "9,3"),
    (9, "IDX NINE", 20240101, "INDEX", None, None, "8,7"),
    (10, "DER TEN", 20240101, "DER_INDEX", 4, "ACTION", None),
]
# Invented deals: a repeated row, an unknown and a null product, odd amounts.
DEALS_ROWS = [
    (100, "a", 20240105, 10, "-413056,81", 1),
    (100, "a", 20240105, 10, "-413056,81", 1),
    (101, "b", 20230230, 5, "1.234,56", 5),
    (102, "c", 2023131, 5, " 12.5 ", 6),
    (103, "d", 20240105, 5, "N/A", 42),
    (104, "e", 20240105, 5, None, None),
    (105, "f", 20240105, 5, "", 4),
    (106, "g", 20240105, 5, "12345678901234567,00", 10),
]


@pytest.fixture
def products(spark):
    return spark.createDataFrame(PRODUCTS_ROWS, PRODUCTS)


@pytest.fixture
def deals(spark):
    return spark.createDataFrame(DEALS_ROWS, DEALS)


def test_index_constituents_keep_raw_pieces(products):
    pieces = sorted((r["id"], r["index_underlying"]) for r in inst.index_constituents(products).collect())
    assert [p for i, p in pieces if i == 1] == sorted([" 2", "02", "2.0", "X3", "", "4", "99", ""])
    assert {i for i, _ in pieces} == {1, 4, 8, 9}


def test_constituent_ids_parse_signed_digits_only(products):
    values = sorted(r["value"] for r in inst.constituent_ids(products).collect())
    assert values == sorted([2, 2, 4, 99, 3, 5, 2, 9, 3, 8, 7])


def test_index_deal_detail_matches_tokens(deals, products):
    rows = inst.index_deal_detail(deals, products).collect()
    assert len(rows) == 2 * 8 + 2
    matched = sorted((r["index_underlying"], r["constituent_id"]) for r in rows if r["deal_id"] == 100)
    assert matched[:4] == [("", None), ("", None), ("", None), ("", None)]
    assert (" 2", 2) in matched and ("02", 2) in matched and ("2.0", None) in matched
    assert ("99", None) in matched and ("4", 4) in matched


def test_nested_and_unmatched(products):
    nested = sorted((r["index_id"], r["nested_id"]) for r in inst.nested_indexes(products).collect())
    assert nested == [(1, 4), (8, 9), (9, 8)]
    unmatched = sorted(r["index_underlying"] for r in inst.unmatched_constituents(products).collect())
    assert unmatched == sorted(["2.0", "X3", "", "99", ""])


def test_index_leaf_constituents_handles_cycles(products):
    got = sorted(tuple(r) for r in index_lists.index_leaf_constituents(products).collect())
    assert got == [(1, 2, "ACTION"), (1, 3, "ACTION"), (1, 5, "DER_ACTION"),
                   (4, 3, "ACTION"), (4, 5, "DER_ACTION"),
                   (8, 3, "ACTION"), (8, 7, "Index"),
                   (9, 3, "ACTION"), (9, 7, "Index")]


def test_deal_joins(deals, products):
    assert inst.deals_with_products(deals, products).count() == 6
    under = {r["deal_id"]: (r["udl_id"], r["udl_type"])
             for r in inst.deals_with_underlying(deals, products).collect()}
    assert under == {101: (2, "ACTION"), 102: (None, None), 106: (4, "INDEX")}
    assert sorted(r["id"] for r in inst.orphan_deals(deals, products).collect()) == [103, 104]
    assert sorted(r["id"] for r in inst.deals_on_indexes(deals, products).collect()) == [100, 100, 105]
    assert sorted(r["id"] for r in inst.deals_on_constituents(deals, products).collect()) == [101, 105]
    mism = [tuple(r) for r in inst.ul_type_mismatches(products).collect()]
    assert mism == [(10, 4, "ACTION", "INDEX")]
    assert [r["id"] for r in inst.unmatched_underlyings(products).collect()] == [6]


def test_parse_deal_fields(deals):
    got = {r["valeur"]: (r["date"], r["amount"]) for r in inst.parse_deal_fields(deals).collect()}
    assert got["a"] == (datetime.date(2024, 1, 5), Decimal("-413056.81"))
    assert got["b"] == (None, None)
    assert got["c"] == (None, Decimal("12.50"))
    assert got["d"][1] is None and got["e"][1] is None and got["f"][1] is None
    assert got["g"][1] is None
    errors = {r["id"]: (r["bad_date"], r["bad_amount"]) for r in inst.deal_field_errors(deals).collect()}
    assert errors == {101: (True, True), 102: (True, False), 103: (False, True),
                      104: (False, True), 105: (False, True), 106: (False, True)}


def test_parse_product_maturity(products):
    got = {r["id"]: r["maturity"] for r in inst.parse_product_fields(products).collect()}
    assert got[1] == datetime.date(2025, 1, 1) and got[6] == datetime.date(2024, 2, 29)
    assert got[2] is None and got[3] is None and got[4] is None and got[5] is None


def test_resent_deals_and_notional(deals):
    assert [tuple(r) for r in inst.resent_deals(deals).collect()] == [(100, 2)]
    got = {r["product_id"]: (r["n_deals"], r["notional"], r["n_unreadable"])
           for r in inst.deal_notional_by_product(deals).collect()}
    assert got[1] == (1, Decimal("-413056.81"), 0)
    assert got[6] == (1, Decimal("12.50"), 0)
    assert got[5] == (1, None, 1)


def test_underlying_positions(deals, products):
    got = {r["ul_id"]: (r["ul_name"], r["n_deals"], r["notional"])
           for r in inst.underlying_positions(deals, products).collect()}
    assert got == {2: ("EQ TWO", 1, None), 0: (None, 1, Decimal("12.50")), 4: ("IDX FOUR", 1, None)}


def test_index_leaf_constituents_spread_joins_change_nothing(spark, small_tables):
    from riskbook.operators.skew import HotKeySplit
    from riskbook.sources.tables import read_products
    products = read_products(spark, small_tables)
    # Every key counts as wide, so every join of the closure is spread.
    spread = index_lists.index_leaf_constituents(
        products, split=HotKeySplit(min_rows=1, rows_per_bucket=5, buckets=4))
    assert sorted(map(tuple, spread.collect())) == sorted(
        map(tuple, index_lists.index_leaf_constituents(products).collect()))


def test_amount_with_a_line_separator_is_null(spark):
    from riskbook.functions.parsing import amount_is_well_formed, decimal_amount
    from pyspark.sql import functions as F
    row = spark.createDataFrame([("12,50 ",)], "a string").select(
        decimal_amount(F.col("a")).alias("v"), amount_is_well_formed(F.col("a")).alias("ok")).first()
    assert row["v"] is None and not row["ok"]
