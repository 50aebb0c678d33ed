"""Named queries over a folder of the book's tables.

Each function takes a session and the folder holding ``products``,
``deals``, ``trades`` and ``composition`` as Parquet, and returns the
query's result as a DataFrame. Jobs that write tables put them in a new
run folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskbook.functions.measures import NONZERO, PRESENT, THRESHOLD
from riskbook.operators import composition as comp
from riskbook.operators import exposure, index_lists
from riskbook.operators import instruments as inst
from riskbook.operators import sensitivities as sens
from riskbook.plans import jobs
from riskbook.session import run_folder
from riskbook.sources import tables
from riskbook.streaming import jobs as stream_jobs
from riskbook.streaming.sources import deals_stream, trades_stream


def _trades(spark, d):
    return tables.read_trades(spark, d)


def _products(spark, d):
    return tables.read_products(spark, d)


def _deals(spark, d):
    return tables.read_deals(spark, d)


def _edges(spark, d):
    return tables.read_composition(spark, d)


# --- sensitivities ---------------------------------------------------------

def delta_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensitivity rows whose measure is exactly DELTA (case and spaces matter), repeats kept."""
    return sens.delta_rows(_trades(spark, tables_dir))


def curvature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensitivity rows whose measure is exactly CURVATURE, repeats kept."""
    return sens.curvature_rows(_trades(spark, tables_dir))


def vega_filter_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loosest screen filter: any vega counts, so every row passes unchanged."""
    return sens.vega_filter(_trades(spark, tables_dir), PRESENT)


def vega_filter_nonzero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row except VEGA rows whose amount is zero or null; a NaN vega passes."""
    return sens.vega_filter(_trades(spark, tables_dir), NONZERO)


def vega_filter_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row except VEGA rows whose amount is null, NaN or below 0.0001 in absolute value."""
    return sens.vega_filter(_trades(spark, tables_dir), THRESHOLD)


def delta_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net delta per (tradeid, currency): exact sum of DELTA amounts, rounded half to even at 7 places.

    Null keys form their own groups; a NaN or infinite amount makes the group's
    result the plain double sum.
    """
    return sens.delta_sum(_trades(spark, tables_dir))


def net_delta_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolio delta ladder: net delta of all trades per currency, with the DELTA row count."""
    return sens.net_delta_by_currency(_trades(spark, tables_dir))


def net_delta_by_underlying(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delta ladder per risk underlying (a derivative's ul_id, else the product) and currency."""
    return sens.net_delta_by_underlying(_trades(spark, tables_dir), _products(spark, tables_dir))


def curvature_with_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CURVATURE row with non-null keys that match a delta group, plus its net delta."""
    return sens.curvature_with_delta(_trades(spark, tables_dir))


def curvature_without_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CURVATURE rows the netting join drops (null key or no delta in the group), for reconciliation."""
    return sens.curvature_without_delta(_trades(spark, tables_dir))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the net delta table and of the curvature-with-delta rows."""
    trades = _trades(spark, tables_dir)
    groups = sens.trade_groups(trades)
    return sens.row_counts(sens.net_delta_from_groups(groups),
                           sens.curvature_with_delta(trades, groups))


def curvature_with_vega(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CURVATURE rows of (tradeid, currency) groups holding a vega of absolute value >= 0.0001."""
    return sens.curvature_with_vega(_trades(spark, tables_dir), THRESHOLD)


def curvature_with_vega_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CURVATURE rows of groups holding any VEGA row at all."""
    return sens.curvature_with_vega(_trades(spark, tables_dir), PRESENT)


def curvature_with_vega_nonzero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CURVATURE rows of groups holding a non-zero (or NaN) vega."""
    return sens.curvature_with_vega(_trades(spark, tables_dir), NONZERO)


def screened_curvature_with_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both risk jobs combined: curvature rows with their net delta, in groups with a material vega."""
    return sens.screened_curvature_with_delta(_trades(spark, tables_dir))


def vega_without_curvature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups with a material vega but no curvature row, which the screen silently skips."""
    return sens.vega_without_curvature(_trades(spark, tables_dir))


def measure_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows per (tradeid, currency, measure); nulls are ordinary values."""
    return sens.measure_buckets(_trades(spark, tables_dir))


def approx_distinct_trades_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct trades per currency, for sizing and skew checks."""
    return sens.approx_distinct_trades_by_currency(_trades(spark, tables_dir))


def trades_without_deal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades with sensitivity rows but no booked deal, with their row and currency counts."""
    return sens.trades_without_deal(_trades(spark, tables_dir), _deals(spark, tables_dir))


def nonstandard_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency and measure codes not written upper-case without outer spaces, with row counts."""
    return sens.nonstandard_codes(_trades(spark, tables_dir))


def trades_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensitivity rows that cannot enter netting or screening, with the first fault as reason.

    The job also writes the clean remainder next to the quarantined rows.
    """
    bad, _clean = jobs.quarantine_trades(_trades(spark, tables_dir),
                                         run_folder(spark, "trades_quarantine"))
    return bad


def delta_netting_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole delta netting job; returns the curvature rows with their net delta.

    Writes the net delta table, the joined rows and their row counts.
    """
    result = jobs.delta_netting(_trades(spark, tables_dir), run_folder(spark, "delta_netting"))
    return result.curvature_with_delta


def optionality_screen_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole optionality screen job; returns the screened curvature rows it writes."""
    return jobs.optionality_screen(_trades(spark, tables_dir),
                                   run_folder(spark, "optionality_screen"))


# --- products and deals ----------------------------------------------------

def index_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose type is exactly INDEX."""
    return inst.index_products(_products(spark, tables_dir))


def equity_underlying_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose declared underlying type is exactly ACTION (an equity)."""
    return inst.equity_underlying_products(_products(spark, tables_dir))


def underlying_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products as an underlying lookup: udl_id, ul_name, ul_type."""
    return inst.underlying_view(_products(spark, tables_dir))


def parse_product_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with maturity as a date; null when the yyyyMMdd number names no calendar date."""
    return inst.parse_product_fields(_products(spark, tables_dir))


def parse_deal_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals with date as a date and the decimal-comma amount as decimal(18,2); bad values become null."""
    return inst.parse_deal_fields(_deals(spark, tables_dir))


def deal_field_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal rows whose date or amount cannot be read, flagging which field is bad."""
    return inst.deal_field_errors(_deals(spark, tables_dir))


def deals_with_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deal with the product it was dealt on; deals on unknown products drop out."""
    return inst.deals_with_products(_deals(spark, tables_dir), _products(spark, tables_dir))


def deals_with_underlying(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals on products declaring an equity underlying, with that underlying looked up one hop."""
    return inst.deals_with_underlying(_deals(spark, tables_dir), _products(spark, tables_dir))


def deals_on_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals whose product is an index, with the product's name and type."""
    return inst.deals_on_indexes(_deals(spark, tables_dir), _products(spark, tables_dir))


def deals_on_constituents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals on a product named in any product's constituent list, each deal row once."""
    return inst.deals_on_constituents(_deals(spark, tables_dir), _products(spark, tables_dir))


def orphan_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals whose product is missing from the product master (the product joins drop them)."""
    return inst.orphan_deals(_deals(spark, tables_dir), _products(spark, tables_dir))


def unmatched_underlyings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derivatives whose underlying id names no product."""
    return inst.unmatched_underlyings(_products(spark, tables_dir))


def ul_type_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derivatives whose declared underlying type differs from the underlying's real type."""
    return inst.ul_type_mismatches(_products(spark, tables_dir))


def index_constituents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per index and raw constituent token, empty and padded tokens included."""
    return inst.index_constituents(_products(spark, tables_dir))


def constituent_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer product ids named in all products' lists, repeats kept; unreadable tokens skipped."""
    return inst.constituent_ids(_products(spark, tables_dir))


def index_deal_constituents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deal on an index, once per constituent token, with size and amount repeated."""
    return inst.index_deal_constituents(_deals(spark, tables_dir), _products(spark, tables_dir))


def index_deal_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index deal constituent rows with each token's own product record, one level deep."""
    return inst.index_deal_detail(_deals(spark, tables_dir), _products(spark, tables_dir))


def nested_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index list tokens that name another index."""
    return inst.nested_indexes(_products(spark, tables_dir))


def unmatched_constituents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index list tokens that resolve to no product."""
    return inst.unmatched_constituents(_products(spark, tables_dir))


def resent_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal ids delivered on more than one row, with the number of copies."""
    return inst.resent_deals(_deals(spark, tables_dir))


def deal_notional_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: distinct deals, summed parsed notional and unreadable amounts."""
    return inst.deal_notional_by_product(_deals(spark, tables_dir))


def underlying_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct deals and summed notional per declared equity underlying of the dealt product."""
    return inst.underlying_positions(_deals(spark, tables_dir), _products(spark, tables_dir))


def deals_after_maturity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals traded after their product matured, re-sent copies once."""
    return inst.deals_after_maturity(_deals(spark, tables_dir), _products(spark, tables_dir))


def late_booked_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals dated more than 30 days before the median date of their block of 1000 ids."""
    return inst.late_booked_deals(_deals(spark, tables_dir))


def index_leaf_constituents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-index products each index ultimately contains through nested lists."""
    return index_lists.index_leaf_constituents(_products(spark, tables_dir))


def deal_enrichment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole deal enrichment job; returns the deals on equity derivatives with their underlying.

    Also writes index constituents, index deal detail and constituent ids.
    """
    raw_products = spark.read.parquet(tables.table_path(tables_dir, "products"))
    result = jobs.deal_enrichment(_deals(spark, tables_dir), raw_products,
                                  run_folder(spark, "deal_enrichment"))
    return result.deals_with_underlying


# --- composition -----------------------------------------------------------

def bind_composition_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composition edges bound to the fixed record by name (sharetype becomes share_type)."""
    return _edges(spark, tables_dir)


def distinct_underlyings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node that holds something, inner nodes included."""
    return comp.distinct_underlyings(_edges(spark, tables_dir))


def node_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node once, with the type declared by the lowest-seq edge naming it as a child."""
    return comp.node_catalog(_edges(spark, tables_dir))


def adjacency_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parent with its children and weights in file order."""
    return comp.adjacency_lists(_edges(spark, tables_dir))


def classify_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each edge flagged is_leaf when its child never holds anything."""
    return comp.classify_edges(_edges(spark, tables_dir))


def childless_index_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes declared INDEX that hold nothing, so the look-through treats them as leaves."""
    return comp.childless_index_nodes(_edges(spark, tables_dir))


def conflicting_share_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes that different edges declare with different types."""
    return comp.conflicting_share_types(_edges(spark, tables_dir))


def duplicate_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent-child pairs delivered on several edge rows, whose weights the look-through adds up."""
    return comp.duplicate_edges(_edges(spark, tables_dir))


def parent_weight_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parents whose direct weights miss 1 by more than 0.01 or include a zero or negative weight."""
    return comp.parent_weight_check(_edges(spark, tables_dir))


def composition_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges that block a look-through: a null name or weight, or lying on a directed cycle."""
    return comp.composition_problems(_edges(spark, tables_dir))


def look_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective weight of each leaf share in every parent node, through all nesting levels."""
    return comp.look_through(_edges(spark, tables_dir))


def look_through_seeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look-through from top-level nodes only (held by nobody), each seeded with weight one."""
    return comp.look_through_seeded(_edges(spark, tables_dir))


def _paths(spark, tables_dir):
    edges = _edges(spark, tables_dir)
    comp.check_edges(edges)
    return comp.leaf_paths(edges)


def look_through_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look-through as one row per parent node holding a map from leaf share to weight."""
    return comp.look_through_maps(_paths(spark, tables_dir))


def root_weight_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parent node: number of reachable leaves and the sum of their weights."""
    return comp.root_weight_totals(_paths(spark, tables_dir))


def share_index_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per leaf share: number of parent nodes holding it at any depth."""
    return comp.share_index_counts(_paths(spark, tables_dir))


def node_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parent node: number of edges on the longest path down to a leaf."""
    return comp.node_depth(tables.read_composition(spark, tables_dir))


def look_through_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable first page: the first 20 look-through rows by underlying, then share."""
    return comp.preview(comp.look_through(_edges(spark, tables_dir)), ["underlying", "share"])


def look_through_top_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten leaves with the largest absolute look-through weight in each parent node."""
    return comp.top_shares(comp.look_through(_edges(spark, tables_dir)))


def look_through_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole look-through job: bind, validate, write the node catalog and the look-through table."""
    raw = spark.read.parquet(tables.table_path(tables_dir, "composition"))
    return jobs.look_through_job(raw, run_folder(spark, "look_through")).look_through


def share_delta_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole share risk job: net delta per leaf share and currency, through derivatives and indexes."""
    return jobs.share_delta_job(_trades(spark, tables_dir), _products(spark, tables_dir),
                                tables.read_product_nodes(spark, tables_dir), _edges(spark, tables_dir),
                                run_folder(spark, "share_delta"))


def index_product_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every index product with its node in the composition, null where the key gives none."""
    return exposure.index_product_nodes(_products(spark, tables_dir), tables.read_product_nodes(spark, tables_dir),
                                        _edges(spark, tables_dir))


def index_deal_share_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deal on an index looked through to its leaf shares."""
    return exposure.index_deal_share_exposure(_deals(spark, tables_dir), _products(spark, tables_dir),
                                              tables.read_product_nodes(spark, tables_dir), _edges(spark, tables_dir))


def share_exposure_by_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The book's notional and size exposure to each leaf share through deals on indexes."""
    return exposure.share_exposure_by_share(_deals(spark, tables_dir), _products(spark, tables_dir),
                                            tables.read_product_nodes(spark, tables_dir), _edges(spark, tables_dir))


def index_source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constituents that an index has only in the product master or only in the composition."""
    return exposure.index_source_differences(_products(spark, tables_dir), tables.read_product_nodes(spark, tables_dir),
                                             _edges(spark, tables_dir))


def position_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The book's notional in each product after every day on which it was dealt."""
    return inst.position_history(_deals(spark, tables_dir))


# --- streams ---------------------------------------------------------------
# The given folder acts as the landing folder: each stream picks up its
# table's file or files there and runs until every file present is processed.

def _landing(tables_dir: str, name: str) -> str:
    """Pattern of one table's path: a stream takes a pattern for a single file as for a folder."""
    return f"{tables_dir}/{name}.parque[t]"


def delta_sum_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net deltas kept current while sensitivity files arrive; returns the final table."""
    run = run_folder(spark, "delta_sum_stream")
    stream = trades_stream(spark, _landing(tables_dir, "trades"), "*.parquet")
    stream_jobs.delta_sum_stream(stream, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return stream_jobs.read_delta_sum_table(spark, f"{run}/table")


def curvature_with_vega_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Optionality screen over sensitivity files as they arrive; returns the screened rows."""
    run = run_folder(spark, "curvature_with_vega_stream")
    stream = trades_stream(spark, _landing(tables_dir, "trades"), "*.parquet")
    stream_jobs.curvature_with_vega_stream(stream, f"{run}/out",
                                           f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/out")


def curvature_with_delta_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curvature rows with their current net delta while files arrive; returns the final table."""
    run = run_folder(spark, "curvature_with_delta_stream")
    stream = trades_stream(spark, _landing(tables_dir, "trades"), "*.parquet")
    stream_jobs.curvature_with_delta_stream(stream, f"{run}/table",
                                            f"{run}/checkpoint").awaitTermination()
    return stream_jobs.read_curvature_with_delta_table(spark, f"{run}/table")


def deals_with_products_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals enriched with their product as they arrive; returns the appended rows."""
    run = run_folder(spark, "deals_with_products_stream")
    stream = deals_stream(spark, _landing(tables_dir, "deals"), "*.parquet")
    stream_jobs.deals_with_products_stream(stream, _products(spark, tables_dir), f"{run}/out",
                                           f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/out")
