"""The book's four batch jobs, each writing its tables to an output folder.

The output folder is a :class:`~riskbook.sources.snapshots.SnapshotTable`:
each run writes its tables into a new version and commits it last, so a
run stopped half way leaves the previous run's tables as the latest ones,
and nothing written before is overwritten. Read a job's latest output with
``SnapshotTable(spark, output_dir).read(name)``. Each job returns the
written tables read back: later steps read the written table instead of
recomputing its lineage.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskbook.functions.measures import THRESHOLD, VEGA_THRESHOLD
from riskbook.operators import composition as comp
from riskbook.operators import exposure
from riskbook.operators import instruments as inst
from riskbook.operators import sensitivities as sens
from riskbook.sources.delimited import read_tolerantly
from riskbook.sources.schemas import bind_composition, conform_optional_columns
from riskbook.sources.snapshots import SnapshotTable

ENRICHED_DEAL_COLUMNS = ("deal_id", "valeur", "date", "size", "amount", "product_id",
                         "product_name", "type", "ul_id", "ul_type",
                         "udl_id", "ul_name", "udl_type")


class _Run:
    """One run of a job: a new, uncommitted version of the output table."""

    def __init__(self, spark, output_dir: str):
        self.table = SnapshotTable(spark, output_dir)
        self.version = self.table.begin()
        self.names: list[str] = []

    def write(self, name: str, df: DataFrame) -> DataFrame:
        self.names.append(name)
        return self.table.write_part(self.version, name, df)

    def write_counted(self, name: str, df: DataFrame) -> tuple[DataFrame, int]:
        """Write a table and count its rows on the way, without reading it again."""
        seen = Observation()
        written = self.write(name, df.observe(seen, F.count(F.lit(1)).alias("rows")))
        return written, seen.get["rows"]

    def commit(self) -> None:
        self.table.finish(self.version, self.names, f"run-{uuid.uuid4().hex}")


@dataclass
class NettingResult:
    net_delta: DataFrame
    row_counts: DataFrame
    curvature_with_delta: DataFrame


def delta_netting(trades: DataFrame, output_dir: str) -> NettingResult:
    """Net deltas per trade and currency, then attach them to curvature rows.

    Writes ``trade_groups`` (per-key partials and row counts),
    ``delta_sum`` (one row per key, null keys as groups),
    ``curvature_with_delta`` and ``row_counts``. Both later steps read the
    written group table, so the aggregation runs once, and rows are counted
    while they are written.
    """
    run = _Run(trades.sparkSession, output_dir)
    groups = run.write("trade_groups", sens.trade_groups(trades))
    net, n_net = run.write_counted("delta_sum", sens.net_delta_from_groups(groups))
    joined, n_joined = run.write_counted("curvature_with_delta", sens.curvature_with_delta(trades, groups))
    counts = run.write("row_counts", trades.sparkSession.createDataFrame(
        [("delta_sum", n_net), ("curvature_with_delta", n_joined)], "dataset string, n_rows long"))
    run.commit()
    return NettingResult(net, counts, joined)


def optionality_screen(trades: DataFrame, output_dir: str, mode: str = THRESHOLD,
                       threshold: float = VEGA_THRESHOLD) -> DataFrame:
    """Write the curvature rows of groups with a qualifying vega (``screened``)."""
    run = _Run(trades.sparkSession, output_dir)
    screened = run.write("screened", sens.curvature_with_vega(trades, mode, threshold))
    run.commit()
    return screened


@dataclass
class LookThroughResult:
    node_catalog: DataFrame
    look_through: DataFrame


def look_through_job(composition: DataFrame, output_dir: str) -> LookThroughResult:
    """Bind, validate and look through a composition delivery.

    ``composition`` is bound to the fixed edge record (``sharetype`` to
    ``share_type``, names ignoring case). A null name or weight, or a cycle,
    stops the job with an error before anything is written. Writes
    ``node_catalog`` and ``look_through``, replacing earlier output.
    """
    edges = bind_composition(composition)
    comp.check_edges(edges)
    table = comp.leaf_paths(edges, leaf_types=True).select(
        "underlying", "share", "share_type", "weight")
    run = _Run(composition.sparkSession, output_dir)
    catalog = run.write("node_catalog", comp.node_catalog(edges))
    look = run.write("look_through", table)
    run.commit()
    return LookThroughResult(catalog, look)


@dataclass
class EnrichmentResult:
    deals_with_underlying: DataFrame
    index_constituents: DataFrame
    index_deal_detail: DataFrame
    constituent_ids: DataFrame


def deal_enrichment(deals: DataFrame, products: DataFrame, output_dir: str,
                    ul_type: str = inst.EQUITY) -> EnrichmentResult:
    """Enrich deals with products, underlyings and index constituents.

    Products missing one of ``ul_id``/``ul_type`` get both as typed nulls.
    Writes ``deals_with_underlying`` (deals on products declaring a
    ``ul_type`` underlying, with that underlying), ``index_constituents``,
    ``index_deal_detail`` and ``constituent_ids``.
    """
    products = conform_optional_columns(products)
    enriched = inst.deals_with_underlying(deals, products, ul_type).select(*ENRICHED_DEAL_COLUMNS)
    run = _Run(deals.sparkSession, output_dir)
    result = EnrichmentResult(
        run.write("deals_with_underlying", enriched),
        run.write("index_constituents", inst.index_constituents(products)),
        run.write("index_deal_detail", inst.index_deal_detail(deals, products)),
        run.write("constituent_ids", inst.constituent_ids(products)))
    run.commit()
    return result


def quarantine_trades(trades: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write faulty sensitivity rows (with ``reason``) and the clean remainder."""
    bad, clean = sens.split_quarantine(trades)
    run = _Run(trades.sparkSession, output_dir)
    written = (run.write("quarantine", bad), run.write("clean", clean))
    run.commit()
    return written


def delivery_intake(spark: SparkSession, path: str, schema: StructType, output_dir: str,
                    optional: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Take in a text delivery that may hold faulty lines: write its good ``rows`` and its ``faulty_lines``.

    The text is parsed once. Faulty lines are kept as delivered
    (:func:`riskbook.sources.delimited.read_tolerantly`), never fail the job and
    change no other row.
    """
    lines = read_tolerantly(spark, path, schema, optional=optional)
    run = _Run(spark, output_dir)
    every = run.write("lines", lines)
    written = (run.write("rows", every.filter("faulty_line IS NULL").drop("faulty_line")),
               run.write("faulty_lines", every.filter("faulty_line IS NOT NULL").select("faulty_line")))
    run.commit()
    return written


def share_delta_job(trades: DataFrame, products: DataFrame, nodes: DataFrame, edges: DataFrame,
                    output_dir: str) -> DataFrame:
    """Write ``share_delta``, the book's net delta per leaf share and currency.

    The new version of the table takes the place of any earlier one. A cycle
    in the composition raises an error before anything is written.
    """
    look = comp.look_through(edges)
    run = _Run(trades.sparkSession, output_dir)
    result = run.write("share_delta", exposure.share_deltas(exposure.node_deltas(trades, products, nodes), look))
    run.commit()
    return result
