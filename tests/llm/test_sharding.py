import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from texts import documents

from riskbook.llm.sharding import balanced_tree, reweighted, shard_of, sharded

ROWS = [(i, f"text {i % 7}") for i in range(4000)] + [(5, "again"), (5, "again"), (None, None), (None, "é"), (9000, "")]


def test_growth_moves_rows_only_into_the_new_shard(spark):
    rows = sharded(documents(spark, ROWS)).collect()
    assert len(rows) == len(ROWS)
    assert all(r["grown_shard"] in (r["shard"], 16) for r in rows)
    sizes = Counter(r["shard"] for r in rows)
    assert set(sizes) == set(range(16)) and max(sizes.values()) < 1.5 * 4000 / 16
    assert 0.5 * 4000 / 17 < sum(r["grown_shard"] == 16 for r in rows) < 1.5 * 4000 / 17


def test_places_are_gapless_and_sizes_are_bytes(spark):
    rows = sharded(documents(spark, ROWS)).collect()
    for shard in range(16):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    text = {doc: (t or "").encode() for doc, t in ROWS if doc is not None}
    for r in rows:
        if r["doc_id"] is not None:
            assert r["size"] == len(text[r["doc_id"]]) + 1 or r["doc_id"] == 5
            assert r["text_crc32"] == zlib.crc32(text[r["doc_id"]]) or r["doc_id"] == 5


@pytest.mark.parametrize("weight", [0.0, 3.0])
def test_reweighting_confines_movement(spark, weight):
    tree = balanced_tree(16)
    changed = reweighted(tree, {5: weight})
    keys = spark.range(5000).select(shard_of(F.col("id"), tree).alias("a"), shard_of(F.col("id"), changed).alias("b"))
    # Shard 5 is in region 1 (shards 4 to 7): nothing moves between other regions.
    moved = keys.filter("a <> b").collect()
    assert moved and all(r["a"] // 4 == 1 or r["b"] // 4 == 1 for r in moved)


def test_empty_table_and_empty_tree(spark):
    assert sharded(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        shard_of(F.lit(1), [])
