"""Products and deals: lookups, typed fields and index constituent lists.

Products are a dimension that still grows with the book, so no join here
forces a broadcast; adaptive execution broadcasts a side that proves small
at runtime and splits the partitions of hot products (a few ids carry a
large share of deals) when it has to shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbook.functions.parsing import (
    amount_is_well_formed, decimal_amount, integer_token, yyyymmdd_to_date)
from riskbook.operators.skew import HotKeySplit, fanout_join

INDEX = "INDEX"
EQUITY = "ACTION"

DEAL_COLUMNS = ("id", "valeur", "date", "size", "amount", "product_id")
PRODUCT_COLUMNS = ("id", "product_name", "maturity", "type", "ul_id", "ul_type", "elements")
DEAL_OUT = ("valeur", "date", "size", "amount", "product_id")


# --- product selections ----------------------------------------------------

def index_products(products: DataFrame) -> DataFrame:
    """Products whose type is exactly ``INDEX``."""
    return products.filter(F.col("type") == F.lit(INDEX))


def equity_underlying_products(products: DataFrame, ul_type: str = EQUITY) -> DataFrame:
    """Products whose declared underlying type is exactly ``ul_type``."""
    return products.filter(F.col("ul_type") == F.lit(ul_type))


def underlying_view(products: DataFrame) -> DataFrame:
    """Products as an underlying lookup: ``udl_id, ul_name, ul_type``."""
    return products.select(F.col("id").alias("udl_id"), F.col("product_name").alias("ul_name"),
                           F.col("type").alias("ul_type"))


def parse_product_fields(products: DataFrame) -> DataFrame:
    """Products with ``maturity`` as a date (null when it names no date)."""
    return products.withColumn("maturity", yyyymmdd_to_date(F.col("maturity")))


# --- deal fields -----------------------------------------------------------

def parse_deal_fields(deals: DataFrame) -> DataFrame:
    """Deals with ``date`` as a date and ``amount`` as ``decimal(18,2)``."""
    return deals.withColumns({"date": yyyymmdd_to_date(F.col("date")),
                              "amount": decimal_amount(F.col("amount"))})


def deal_field_errors(deals: DataFrame) -> DataFrame:
    """Deal rows whose date or amount cannot be read, with the faulty fields."""
    return (deals.select("id", "date", "amount",
                         yyyymmdd_to_date(F.col("date")).isNull().alias("bad_date"),
                         (~amount_is_well_formed(F.col("amount"))).alias("bad_amount"))
            .filter(F.col("bad_date") | F.col("bad_amount")))


# --- deals with their products ---------------------------------------------

def _deal_columns(alias: str = "d"):
    return [F.col(f"{alias}.id").alias("deal_id")] + [F.col(f"{alias}.{c}") for c in DEAL_OUT]


def deals_with_products(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Each deal with the product it was dealt on; unknown products drop out."""
    d, p = deals.alias("d"), products.alias("p")
    return d.join(p, F.col("d.product_id") == F.col("p.id"), "inner").select(
        *_deal_columns(), *[F.col(f"p.{c}") for c in PRODUCT_COLUMNS[1:]])


def deals_with_underlying(deals: DataFrame, products: DataFrame,
                          ul_type: str = EQUITY) -> DataFrame:
    """Deals on products declaring a ``ul_type`` underlying, with that underlying.

    The underlying is looked up one hop by ``ul_id``; an unknown or null
    ``ul_id`` keeps the deal with null ``udl_id, ul_name, udl_type``.
    The underlying is resolved on the product side first, so the deals are
    shuffled once, by ``product_id``.
    """
    udl = underlying_view(products).withColumnRenamed("ul_type", "udl_type")
    eq = equity_underlying_products(products, ul_type)
    resolved = eq.join(udl, eq["ul_id"] == udl["udl_id"], "left")
    d, p = deals.alias("d"), resolved.alias("p")
    return d.join(p, F.col("d.product_id") == F.col("p.id"), "inner").select(
        *_deal_columns(), *[F.col(f"p.{c}") for c in PRODUCT_COLUMNS[1:]],
        "p.udl_id", "p.ul_name", "p.udl_type")


def deals_on_indexes(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Deals whose product is an index, with the product's name and type."""
    d = deals.alias("d")
    p = index_products(products).select("id", "product_name", "type").alias("p")
    return d.join(p, F.col("d.product_id") == F.col("p.id"), "inner").select(
        *[F.col(f"d.{c}") for c in DEAL_COLUMNS], "p.product_name", "p.type")


def orphan_deals(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Deals whose product id is null or names no product."""
    ids = products.select(F.col("id").alias("_pid"))
    return deals.join(ids, F.col("product_id") == F.col("_pid"), "left_anti")


def unmatched_underlyings(products: DataFrame) -> DataFrame:
    """Products whose non-null ``ul_id`` names no product."""
    ids = products.select(F.col("id").alias("_pid"))
    return (products.filter(F.col("ul_id").isNotNull())
            .join(ids, F.col("ul_id") == F.col("_pid"), "left_anti")
            .select("id", "type", "ul_id", "ul_type"))


def ul_type_mismatches(products: DataFrame) -> DataFrame:
    """Products whose declared ``ul_type`` differs from the underlying's real type."""
    p = products.select("id", "ul_id", "ul_type").alias("p")
    u = products.select(F.col("id").alias("_uid"), F.col("type").alias("actual_type"))
    return (p.join(u, F.col("p.ul_id") == F.col("_uid"), "inner")
            .filter(~F.col("p.ul_type").eqNullSafe(F.col("actual_type")))
            .select("p.id", "p.ul_id", "p.ul_type", "actual_type"))


# --- index constituent lists -----------------------------------------------

def index_constituents(products: DataFrame) -> DataFrame:
    """One row per index and raw list token (``index_underlying``).

    Only products typed exactly ``INDEX`` with a non-null list; every piece
    of the comma split is kept as text, empty and padded ones included.
    """
    return (index_products(products).filter(F.col("elements").isNotNull())
            .select("id", "product_name", "maturity", "type", "ul_id", "ul_type",
                    F.explode(F.split("elements", ",", -1)).alias("index_underlying")))


def constituent_ids(products: DataFrame) -> DataFrame:
    """Integer product ids named in the lists of all products, repeats kept."""
    pieces = products.filter(F.col("elements").isNotNull()).select(
        F.explode(F.split("elements", ",", -1)).alias("piece"))
    return (pieces.select(integer_token(F.col("piece")).alias("value"))
            .filter(F.col("value").isNotNull()))


def _deal_rows(deals: DataFrame) -> DataFrame:
    return deals.select(F.col("id").alias("deal_id"), *DEAL_OUT)


def index_deal_constituents(deals: DataFrame, products: DataFrame,
                            split: HotKeySplit = HotKeySplit()) -> DataFrame:
    """Each deal on an index, once per list token; size and amount repeat.

    A broad index with many deals emits deals x tokens rows from one join
    key, so the join spreads such products over tasks (:func:`fanout_join`).
    """
    c = index_constituents(products).select(
        F.col("id").alias("product_id"), "product_name", "index_underlying")
    return fanout_join(_deal_rows(deals), c, ["product_id"], split).select(
        "deal_id", *DEAL_OUT, "product_name", "index_underlying")


def index_deal_detail(deals: DataFrame, products: DataFrame,
                      split: HotKeySplit = HotKeySplit()) -> DataFrame:
    """:func:`index_deal_constituents` with each token's own product, one level deep.

    Tokens are resolved against the product master before the deals join,
    so the (deal x token) rows are produced once and never shuffled; the
    join spreads broad indexes with many deals over tasks (:func:`fanout_join`).
    """
    tokens = index_constituents(products).select(
        "id", "product_name", "index_underlying",
        integer_token(F.col("index_underlying")).alias("_cid"))
    detail = products.select(*[F.col(c).alias(f"constituent_{c}") for c in PRODUCT_COLUMNS])
    resolved = (tokens.join(detail, F.col("_cid") == F.col("constituent_id"), "left")
                .drop("_cid").withColumnRenamed("id", "product_id"))
    return fanout_join(_deal_rows(deals), resolved, ["product_id"], split).select(
        "deal_id", *DEAL_OUT, "product_name", "index_underlying",
        *[f"constituent_{c}" for c in PRODUCT_COLUMNS])


def nested_indexes(products: DataFrame) -> DataFrame:
    """Index list tokens that name another index."""
    rows = index_constituents(products).select(
        F.col("id").alias("index_id"), "index_underlying",
        integer_token(F.col("index_underlying")).alias("_cid"))
    nested = index_products(products).select(F.col("id").alias("nested_id"),
                                             F.col("product_name").alias("nested_name"))
    return rows.join(nested, F.col("_cid") == F.col("nested_id"), "inner").drop("_cid")


def unmatched_constituents(products: DataFrame) -> DataFrame:
    """Index list tokens that resolve to no product."""
    rows = index_constituents(products).select(
        "id", "index_underlying", integer_token(F.col("index_underlying")).alias("_cid"))
    ids = products.select(F.col("id").alias("_pid"))
    return rows.join(ids, F.col("_cid") == F.col("_pid"), "left_anti").drop("_cid")


def deals_on_constituents(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Deals on a product named in any list; each deal row once.

    The semi join ignores repeated ids, so they are not removed first: an
    aggregated side would stop adaptive execution from splitting the
    partitions of hot products on the deals side.
    """
    return deals.join(constituent_ids(products), F.col("product_id") == F.col("value"), "left_semi")


# --- delivery quality and positions -----------------------------------------

def resent_deals(deals: DataFrame) -> DataFrame:
    """Deal ids delivered on more than one row, with the number of copies."""
    return (deals.groupBy("id").agg(F.count(F.lit(1)).alias("n_copies"))
            .filter(F.col("n_copies") > 1))


def deal_notional_by_product(deals: DataFrame) -> DataFrame:
    """Per product: distinct deals, their summed notional and unreadable amounts.

    Re-sent copies of a deal count once (copies are identical rows), so the
    copies are dropped first; the distinct and the sum both aggregate
    map-side before their shuffles.
    """
    unique = deals.select("id", "product_id", "amount").distinct()
    value = decimal_amount(F.col("amount"))
    return unique.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_deals"),
        F.sum(value).alias("notional"),
        F.count(F.when(value.isNull(), 1)).alias("n_unreadable"))


def underlying_positions(deals: DataFrame, products: DataFrame, ul_type: str = EQUITY) -> DataFrame:
    """Deal positions per declared equity underlying.

    From the deals on products declaring a ``ul_type`` underlying, re-sent
    copies are dropped and the parsed notional is summed per ``ul_id``,
    with the underlying's name when the master knows it. Columns:
    ``ul_id, ul_name, n_deals, notional, n_unreadable``.
    """
    rows = (deals_with_underlying(deals, products, ul_type)
            .select("deal_id", "amount", "ul_id", "ul_name").distinct())
    value = decimal_amount(F.col("amount"))
    return rows.groupBy("ul_id", "ul_name").agg(
        F.count(F.lit(1)).alias("n_deals"), F.sum(value).alias("notional"),
        F.count(F.when(value.isNull(), 1)).alias("n_unreadable"))


def deals_after_maturity(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Deals traded after the maturity of the product they were dealt on.

    Both dates must read as calendar dates. The date filter runs right after
    the join, so only the few offending rows reach the final de-duplication,
    which folds re-sent copies (identical rows) into one. Columns
    ``deal_id, product_id, trade_date, maturity_date``.
    """
    d = deals.select(F.col("id").alias("deal_id"), "product_id",
                     yyyymmdd_to_date(F.col("date")).alias("trade_date"))
    p = (products.select(F.col("id").alias("_pid"),
                         yyyymmdd_to_date(F.col("maturity")).alias("maturity_date"))
         .filter(F.col("maturity_date").isNotNull()))
    return (d.join(p, F.col("product_id") == F.col("_pid"), "inner")
            .filter(F.col("trade_date") > F.col("maturity_date"))
            .select("deal_id", "product_id", "trade_date", "maturity_date").distinct())


def late_booked_deals(deals: DataFrame, block_width: int = 1000, min_days: int = 30) -> DataFrame:
    """Deals whose trade date lies well before the dates of their neighbours.

    Deal ids are issued in booking order, so deals with nearby ids were
    booked at about the same time. Ids are cut into blocks of
    ``block_width``; a deal is late when its date is more than ``min_days``
    before the median date of its block. Re-sent copies count once and
    unreadable dates are left out (see :func:`deal_field_errors`).

    Copies are folded by a map-side aggregation before any shuffle, and a
    block holds at most ``block_width`` ids, so the window over a block is
    bounded whatever the skew of the extract. Columns ``deal_id,
    trade_date, block_median, days_early``.
    """
    day = F.unix_date(yyyymmdd_to_date(F.col("date")))
    unique = (deals.select(F.col("id").alias("deal_id"), day.alias("_day"))
              .filter(F.col("_day").isNotNull()).distinct())
    block = Window.partitionBy(F.expr(f"deal_id div {int(block_width)}"))
    with_median = unique.withColumn("_median", F.median("_day").over(block))
    early = F.col("_median") - F.col("_day")
    return (with_median.filter(early > F.lit(min_days))
            .select("deal_id", F.date_from_unix_date("_day").alias("trade_date"),
                    F.date_from_unix_date(F.floor("_median").cast("int")).alias("block_median"),
                    early.alias("days_early")))


def position_history(deals: DataFrame) -> DataFrame:
    """The book's notional in each product after every day on which it was dealt.

    Columns ``product_id, date, n_deals, day_amount, position``. Re-sent copies
    count once, deals without a readable date or amount not at all, and late
    bookings on their trade date. Deals are summed per product and day before
    the running sum, so a popular product is as many rows as it has days.
    """
    read = deals.select("id", "product_id", yyyymmdd_to_date(F.col("date")).alias("date"), decimal_amount(F.col("amount")).alias("amount"))
    days = (read.filter("date IS NOT NULL AND amount IS NOT NULL").distinct().groupBy("product_id", "date")
            .agg(F.count(F.lit(1)).alias("n_deals"), F.sum("amount").cast("decimal(28,2)").alias("day_amount")))
    so_far = Window.partitionBy("product_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("position", F.sum("day_amount").over(so_far).cast("decimal(28,2)"))
