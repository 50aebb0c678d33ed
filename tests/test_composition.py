"""Look-through and the other composition operators on small built graphs."""

import math
import random
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskbook.operators import composition as comp
from riskbook.operators.iteration import GraphCycleError
from riskbook.sources.schemas import COMPOSITION

# A small nested book, made up for the tests: I1 holds I2 and I3, I2 holds I3, and S1 is reached
# by several paths; I4 is held by nobody; the edge I2 -> S2 is delivered
# twice; X9 is typed INDEX but holds nothing.
EDGES = [
    (1, "I1", "S1", "SHARE", 0.5),
    (2, "I1", "I2", "INDEX", 0.25),
    (3, "I1", "I3", "INDEX", 0.25),
    (4, "I2", "S1", "share", 0.5),
    (5, "I2", "S2", "SHARE", 0.25),
    (6, "I2", "I3", None, 0.125),
    (7, "I2", "S2", "SHARE", 0.125),
    (8, "I3", "S3", "FUND", 0.5),
    (9, "I3", "X9", "INDEX", 0.5),
    (10, "I4", "S1", "SHARE", 1.0),
]


def brute_force(edges, roots=None):
    """Sum of path weight products from each root to each leaf, by enumeration."""
    kids = defaultdict(list)
    for _, u, s, _, w in edges:
        kids[u].append((s, w))
    out = defaultdict(float)

    def walk(root, node, weight):
        for child, w in kids[node]:
            if child in kids:
                walk(root, child, weight * w)
            else:
                out[(root, child)] += weight * w

    for root in (roots or list(kids)):
        walk(root, root, 1.0)
    return dict(out)


def as_dict(df, value="weight"):
    return {(r["underlying"], r["share"]): r[value] for r in df.collect()}


def close(a, b):
    return a.keys() == b.keys() and all(math.isclose(a[k], b[k], rel_tol=1e-12, abs_tol=1e-15)
                                        for k in a)


@pytest.fixture
def edges(spark):
    return spark.createDataFrame(EDGES, COMPOSITION)


def test_look_through_equals_path_enumeration(edges):
    got = comp.look_through(edges)
    assert close(as_dict(got), brute_force(EDGES))
    types = {r["share"]: r["share_type"] for r in got.collect()}
    assert types == {"S1": "SHARE", "S2": "SHARE", "S3": "FUND", "X9": "INDEX"}


def test_roots_of_weight_one_sum_to_one(edges):
    totals = {r["underlying"]: r["total_weight"]
              for r in comp.root_weight_totals(comp.leaf_paths(edges)).collect()}
    assert math.isclose(totals["I1"], 0.5 + 0.25 * (0.5 + 0.375 + 0.125) + 0.25)
    assert totals["I4"] == 1.0


def test_seeded_look_through_only_from_top_level(edges):
    got = as_dict(comp.look_through_seeded(edges))
    assert {u for u, _ in got} == {"I1", "I4"}
    assert close(got, {k: v for k, v in brute_force(EDGES).items() if k[0] in ("I1", "I4")})


def test_seed_weight_scales_rows(spark, edges):
    seeds = spark.createDataFrame([("I3", 2.0), ("S1", 1.0)], "underlying string, weight double")
    got = as_dict(comp.look_through_seeded(edges, seeds))
    assert got == {("I3", "S3"): 1.0, ("I3", "X9"): 1.0}


def test_depth_holders_and_catalog(edges):
    paths = comp.leaf_paths(edges)
    depth = {r["underlying"]: r["depth"] for r in comp.node_depth(edges).collect()}
    assert depth == {"I1": 3, "I2": 2, "I3": 1, "I4": 1}
    holders = {r["share"]: r["n_holders"] for r in comp.share_index_counts(paths).collect()}
    assert holders == {"S1": 3, "S2": 2, "S3": 3, "X9": 3}
    catalog = {r["node"]: r["share_type"] for r in comp.node_catalog(edges).collect()}
    assert catalog["I1"] is None and catalog["I4"] is None
    assert catalog["I3"] == "INDEX" and catalog["S1"] == "SHARE"


def test_edge_reports(edges):
    leaves = {r["seq"]: r["is_leaf"] for r in comp.classify_edges(edges).collect()}
    assert [s for s, leaf in sorted(leaves.items()) if not leaf] == [2, 3, 6]
    assert [tuple(r) for r in comp.childless_index_nodes(edges).collect()] == [("X9", 1)]
    dup = comp.duplicate_edges(edges).collect()
    assert [(r["underlying"], r["share"], r["n_edges"], r["first_seq"]) for r in dup] == [
        ("I2", "S2", 2, 5)]
    conflicts = {r["node"]: r["share_types"] for r in comp.conflicting_share_types(edges).collect()}
    assert conflicts == {"S1": ["SHARE", "share"]}
    adj = {r["underlying"]: r["children"] for r in comp.adjacency_lists(edges).collect()}
    assert adj["I2"] == ["S1", "S2", "I3", "S2"]


def test_cycle_is_an_error_and_is_reported(spark):
    rows = EDGES + [(11, "I3", "I1", "INDEX", 0.1), (12, "I4", "I4", "INDEX", 0.1)]
    cyclic = spark.createDataFrame(rows, COMPOSITION)
    with pytest.raises(GraphCycleError):
        comp.look_through(cyclic).collect()
    problems = {r["seq"]: r["problem"] for r in comp.composition_problems(cyclic).collect()}
    assert problems == {2: "cycle", 3: "cycle", 6: "cycle", 11: "cycle", 12: "cycle"}


def test_null_weight_is_an_error(spark):
    rows = EDGES + [(11, "I3", "S4", "SHARE", None)]
    bad = spark.createDataFrame(rows, COMPOSITION)
    with pytest.raises(comp.InvalidCompositionError):
        comp.look_through(bad)
    problems = {r["seq"]: r["problem"] for r in comp.composition_problems(bad).collect()}
    assert problems == {11: "null_field"}


@st.composite
def dags(draw):
    n = draw(st.integers(2, 9))
    edges, seq = [], 0
    for child in range(1, n):
        for parent in draw(st.lists(st.integers(0, child - 1), min_size=0, max_size=3)):
            seq += 1
            w = draw(st.sampled_from([0.5, 0.25, -0.5, 0.0, 1.0, 0.125]))
            edges.append((seq, f"N{parent}", f"N{child}", "SHARE", w))
    if not edges:
        edges.append((1, "N0", "N1", "SHARE", 1.0))
    return edges


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(graph=dags())
def test_look_through_matches_brute_force_on_random_dags(spark, graph):
    df = spark.createDataFrame(graph, COMPOSITION).repartition(3)
    assert close(as_dict(comp.look_through(df)), brute_force(graph))


def test_weight_maps_round_trip(edges):
    paths = comp.leaf_paths(edges)
    flat = comp.flatten_weight_maps(comp.look_through_maps(paths))
    assert as_dict(flat) == as_dict(paths)


def test_parent_weight_check(spark, edges):
    assert comp.parent_weight_check(edges).count() == 0
    skewed = spark.createDataFrame(EDGES + [(11, "I4", "S9", "SHARE", -0.5),
                                            (12, "I3", "S9", "SHARE", 0.005)], COMPOSITION)
    flagged = {r["underlying"]: (r["n_edges"], r["n_nonpositive"])
               for r in comp.parent_weight_check(skewed).collect()}
    assert flagged == {"I4": (2, 1)}


def test_top_shares(edges):
    top = comp.top_shares(comp.look_through(edges), n=2).collect()
    by_root = {}
    for r in top:
        by_root.setdefault(r["underlying"], []).append((r["rank"], r["share"]))
    assert by_root["I1"] == [(1, "S1"), (2, "S3")]
    assert by_root["I4"] == [(1, "S1")]


def test_fanout_rounds_give_the_same_weights(spark, small_tables):
    from riskbook.operators.skew import HotKeySplit
    from riskbook.sources.tables import read_composition
    edges = read_composition(spark, small_tables)
    # Every node counts as wide, so every round takes the fan-out join.
    spread = comp.leaf_paths(edges, split=HotKeySplit(min_rows=1, rows_per_bucket=20, buckets=8))
    plain = comp.leaf_paths(edges, split=HotKeySplit(min_rows=10**12))
    got = {(r["underlying"], r["share"]): (r["weight"], r["max_edges"]) for r in spread.collect()}
    want = {(r["underlying"], r["share"]): (r["weight"], r["max_edges"]) for r in plain.collect()}
    assert got.keys() == want.keys()
    for key, (w, n) in want.items():
        assert got[key][1] == n and math.isclose(got[key][0], w, rel_tol=1e-12, abs_tol=1e-15)


def test_chains_of_any_depth_are_walked(spark):
    rows = [(i, f"N{i}", f"N{i + 1}", "INDEX", 1.0) for i in range(30)]
    edges = spark.createDataFrame(rows, "seq long, underlying string, share string, share_type string, weight double")
    got = comp.look_through_seeded(edges).collect()
    assert [(r["underlying"], r["share"], r["weight"]) for r in got] == [("N0", "N30", 1.0)]


def test_cycle_below_a_seed_is_an_error(spark):
    rows = [(1, "top", "a", "INDEX", 1.0), (2, "a", "b", "INDEX", 1.0), (3, "b", "a", "INDEX", 1.0)]
    edges = spark.createDataFrame(rows, "seq long, underlying string, share string, share_type string, weight double")
    with pytest.raises(GraphCycleError):
        comp.look_through_seeded(edges)


def test_look_through_changes(spark):
    kind = "seq long, underlying string, share string, share_type string, weight double"
    edges = lambda *rows: spark.createDataFrame([(i, a, b, "SHARE", w) for i, (a, b, w) in enumerate(rows)], kind)
    before = edges(("TOP", "SUB", 0.5), ("TOP", "X", 0.5), ("SUB", "Y", 1.0))
    after = edges(("TOP", "SUB", 0.5), ("TOP", "X", 0.5), ("SUB", "Y", 0.5), ("SUB", "Z", 0.5))
    got = {(r[0], r[1]): (r[2], r[3]) for r in comp.look_through_changes(before, after).collect()}
    assert got == {("TOP", "Y"): (0.5, 0.25), ("SUB", "Y"): (1.0, 0.5), ("TOP", "Z"): (None, 0.25), ("SUB", "Z"): (None, 0.5)}
    assert {k: v[::-1] for k, v in got.items()} == {(r[0], r[1]): (r[2], r[3]) for r in comp.look_through_changes(after, before).collect()}


def test_node_depth_reports_a_cycle(spark):
    rows = [(0, "A", "B", "INDEX", 1.0), (1, "B", "A", "INDEX", 1.0), (2, "B", "S", "SHARE", 1.0)]
    edges = spark.createDataFrame(rows, "seq long, underlying string, share string, share_type string, weight double")
    with pytest.raises(GraphCycleError):
        comp.node_depth(edges)
    assert comp.node_depth(edges.filter("false")).count() == 0


def test_edges_on_cycles_equal_brute_force(spark):
    rng = random.Random(5)
    # Invented graph: random edges, a long ring, two rings that share a node, rings in a chain, and a node that holds itself.
    pairs = [(f"N{rng.randrange(40)}", f"N{rng.randrange(40)}") for _ in range(45)]
    pairs += [(f"R{i}", f"R{(i + 1) % 9}") for i in range(9)] + [("A", "B"), ("B", "A"), ("B", "C"), ("C", "B"), ("C", "D"), ("D", "E"), ("E", "D"), ("E", "F"), ("G", "G"), ("A", "B")]
    reach = {u: {s for v, s in pairs if v == u} for u, _ in pairs}
    for _ in pairs:
        for u in reach:
            reach[u] |= {t for s in reach[u] for t in reach.get(s, ())}
    edges = spark.createDataFrame([(i, u, s, "INDEX", 0.5) for i, (u, s) in enumerate(pairs)], COMPOSITION)
    assert {r["seq"] for r in comp.cycle_edges(edges).collect()} == {i for i, (u, s) in enumerate(pairs) if u in reach.get(s, ())}
    assert comp.cycle_edges(edges.filter("underlying = 'E' AND share = 'F'")).count() == 0
