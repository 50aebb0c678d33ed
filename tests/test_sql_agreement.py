"""Every query agrees with its DuckDB SQL on the smallest tables."""

from pathlib import Path

import pytest
from frames import diff, duckdb_rows, same_rows, spark_rows

from riskbook.plans import queries

SQL_DIR = Path(queries.__file__).resolve().parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_dir, folder, name):
    # "odd" holds the same tables with extra nulls, repeated rows and keys.
    tables_dir = f"{data_dir}/{folder}"
    got = spark_rows(getattr(queries, name)(spark, tables_dir))
    want = duckdb_rows((SQL_DIR / f"{name}.sql").read_text(), tables_dir)
    assert same_rows(got, want), diff(got, want)


def test_approx_distinct_within_five_percent(spark, small_tables):
    from pyspark.sql import functions as F

    from riskbook.sources.tables import read_trades
    exact = {r["currency"]: r["n"] for r in read_trades(spark, small_tables)
             .groupBy("currency").agg(F.countDistinct("tradeid").alias("n")).collect()}
    approx = {r["currency"]: r["approx_trades"] for r in
              queries.approx_distinct_trades_by_currency(spark, small_tables).collect()}
    assert approx.keys() == exact.keys()
    for cur, n in exact.items():
        assert abs(approx[cur] - n) <= 0.05 * n, (cur, approx[cur], n)
