"""Delimited text, schema binding and optional columns."""

import pytest

from riskbook.plans.jobs import delivery_intake
from riskbook.sources import schemas
from riskbook.sources.delimited import (read_delimited, read_delimited_composition, read_delimited_products, read_tolerantly,
                                         write_delimited)


def test_delimited_binds_by_header_name(spark, tmp_path):
    path = tmp_path / "trades.txt"
    # Invented rows; columns deliberately out of order, with a blank line,
    # NaN, padded and lower-case values.
    path.write_text("measure|amount|productid|currency|tradeid\n"
                    "DELTA|0.5||EUR|1\n"
                    "\n"
                    "Vega|NaN|7| USD|2\n"
                    "|-1||eur|\n")
    got = read_delimited(spark, str(path), schemas.TRADES).collect()
    assert [tuple(r)[:3] for r in got] == [(1, "EUR", "DELTA"), (2, " USD", "Vega"),
                                          (None, "eur", None)]
    assert got[1]["amount"] != got[1]["amount"]
    assert got[2]["amount"] == -1.0 and got[0]["productid"] is None


def test_delimited_round_trip_keeps_text(spark, tmp_path):
    rows = [(1, " Opération ", 20240101, 3, "-413056,81", 5), (2, None, 20240102, None, "", None)]
    df = spark.createDataFrame(rows, schemas.DEALS)
    write_delimited(df, str(tmp_path / "deals"))
    back = sorted(map(tuple, read_delimited(spark, str(tmp_path / "deals"), schemas.DEALS).collect()))
    assert back == [(1, " Opération ", 20240101, 3, "-413056,81", 5),
                    (2, None, 20240102, None, None, None)]


def test_bind_composition_ignores_case_and_requires_columns(spark):
    df = spark.createDataFrame([(1, "A", "B", "SHARE", 0.5)],
                               "SEQ long, Underlying string, SHARE string, ShareType string, weight double")
    assert schemas.bind_composition(df).columns == ["seq", "underlying", "share", "share_type", "weight"]
    with pytest.raises(schemas.SchemaBindingError):
        schemas.bind_composition(df.drop("weight"))


def test_conform_optional_columns(spark):
    full = spark.createDataFrame([(1, 2, "ACTION")], "id long, ul_id long, ul_type string")
    assert schemas.conform_optional_columns(full) is full
    half = schemas.conform_optional_columns(full.drop("ul_type"))
    assert half.columns == ["id", "ul_id", "ul_type"]
    assert tuple(half.first()) == (1, None, None)
    assert dict(half.dtypes) == {"id": "bigint", "ul_id": "bigint", "ul_type": "string"}


def test_files_are_bound_by_their_own_headers(spark, tmp_path):
    # Invented trades; the second file has its columns in another order.
    (tmp_path / "a.txt").write_text("tradeid|currency|measure|amount|productid\n1|EUR|DELTA|0.5|7\n")
    (tmp_path / "b.txt").write_text("productid|amount|measure|currency|tradeid\n8|1.5|VEGA|USD|2\n\n")
    (tmp_path / "empty.txt").write_text("")
    got = sorted(map(tuple, read_delimited(spark, str(tmp_path), schemas.TRADES).collect()))
    assert got == [(1, "EUR", "DELTA", 0.5, 7), (2, "USD", "VEGA", 1.5, 8)]


def test_composition_text_keeps_file_order_however_it_is_split(spark, tmp_path):
    # Invented edges in two files with different headers, each ending with a blank line.
    edges = [(f"IDX{i % 7}", f"S{i}", "SHARE" if i % 3 else None, i / 8) for i in range(401)]
    text = lambda rows: "".join("|".join("" if v is None else str(v) for v in r) + "\n" for r in rows) + "\n"
    (tmp_path / "1.txt").write_text("underlying|share|sharetype|weight\n" + text(edges[:201]))
    (tmp_path / "2.txt").write_text("weight|sharetype|share|underlying\n" + text(r[::-1] for r in edges[201:]))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (usual, "700"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = sorted(map(tuple, read_delimited_composition(spark, str(tmp_path)).collect()))
            assert got == [(i, *edge) for i, edge in enumerate(edges, 1)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    (tmp_path / "3.txt").write_text("underlying|share|weight\nIDX1|S1|0.5\n")
    with pytest.raises(schemas.SchemaBindingError, match="sharetype"):
        read_delimited_composition(spark, str(tmp_path))


def test_products_text_without_an_underlying_column(spark, tmp_path):
    # Invented products; the second file has no ul_type.
    (tmp_path / "1.txt").write_text("id|product_name|maturity|type|ul_id|ul_type|elements\n4|A|20300101|DER_ACTION|9|ACTION|\n")
    (tmp_path / "2.txt").write_text("elements|type|ul_id|maturity|product_name|id\n07|INDEX|3|0| b |5\n")
    got = sorted(map(tuple, read_delimited_products(spark, str(tmp_path)).collect()))
    assert got == [(4, "A", 20300101, "DER_ACTION", 9, "ACTION", None), (5, " b ", 0, "INDEX", None, None, "07")]


def test_faulty_lines_are_listed_and_change_no_other_row(spark, tmp_path):
    # Invented trades: a field too many, unreadable numbers, a line that ends early, quotes and a file in another order.
    faulty = ["2|EUR|DELTA|1.5|7|x", "3|EUR|DELTA|1,5|7", "4.0|EUR|DELTA|1.5|7", "99999999999999999999|EUR|DELTA|1|7", "5|EUR|DELTA|1.5x"]
    good = ["1|EUR|DELTA|0.5|7", "", "6| usd ||NaN|", "7|EUR", '8|"EUR"|VEGA|-1e-4|9']
    (tmp_path / "1.txt").write_text("\n".join(["tradeid|currency|measure|amount|productid", *faulty[:3], *good, *faulty[3:]]) + "\n")
    (tmp_path / "2.txt").write_text("amount|productid|tradeid|measure|currency|note\n2|3|9|DELTA|CHF|seen\n?|3|9|DELTA|CHF|seen\n")
    lines = read_tolerantly(spark, str(tmp_path), schemas.TRADES)
    got = sorted((tuple(r) for r in lines.collect()), key=repr)
    assert sorted(r[-1] for r in got if r[-1]) == sorted([*faulty, "?|3|9|DELTA|CHF|seen"])
    assert all(r[:-1] == (None,) * 5 for r in got if r[-1])
    rows = {r[0]: r[1:-1] for r in got if not r[-1]}
    assert rows.pop(6)[:2] == (" usd ", None)
    assert rows == {1: ("EUR", "DELTA", 0.5, 7), 7: ("EUR", None, None, None), 8: ("EUR", "VEGA", -1e-4, 9), 9: ("CHF", "DELTA", 2.0, 3)}
    assert lines.filter("faulty_line IS NOT NULL").count() == 6 and lines.select("tradeid").filter("tradeid IS NULL").count() == 6
    with pytest.raises(schemas.SchemaBindingError, match="ul_id"):
        read_tolerantly(spark, str(tmp_path / "1.txt"), schemas.PRODUCTS)


def test_delivery_intake_writes_rows_and_faulty_lines(spark, tmp_path):
    # Invented products.
    (tmp_path / "in.txt").write_text("id|product_name|maturity|type|elements\n1|A|20300101|INDEX|2,3\n2|B|x|ACTION|\n3||||\n")
    rows, faulty = delivery_intake(spark, str(tmp_path / "in.txt"), schemas.PRODUCTS, str(tmp_path / "out"), optional=("ul_id", "ul_type"))
    assert sorted(map(tuple, rows.collect())) == [(1, "A", 20300101, "INDEX", None, None, "2,3"), (3, None, None, None, None, None, None)]
    assert [tuple(r) for r in faulty.collect()] == [("2|B|x|ACTION|",)]


def test_finding_headers_sorts_no_lines(spark, scratch):
    from riskbook.sources.delimited import _first_lines, files_by_header
    for name, text in (("a", "\n \nid|x\n1|2\n"), ("b", "x|id\n2|1\n"), ("c", "id|x\n"), ("d", "")):
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(text)
    plan = _first_lines(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan
    found = {header: [f[-5:] for f in files] for header, files in files_by_header(spark, scratch).items()}
    assert found == {"id|x": ["a.csv", "c.csv"], "x|id": ["b.csv"]}
