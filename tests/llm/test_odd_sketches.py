import random
import re

import numpy as np
import pytest
from texts import documents, prose

from riskbook.llm import odd_sketches
from riskbook.llm.odd_sketches import FINE, QUICK, OddSketch, duplicate_report


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()


def brute(rows):
    sets, label = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {k: min((d for (d, _), x in zip(rows, label) if x == k and d is not None), default=None) for k in set(label)}
    return sorted(((d, len(s), least[k], d == least[k]) for (d, _), s, k in zip(rows, sets, label)), key=repr)


def edited(words, seed, n):
    rng, out = random.Random(seed), list(words)
    for _ in range(n):
        out[rng.randrange(len(out))] = f"edit{rng.random()}"
    return " ".join(out)


@pytest.mark.parametrize("size", [5, 50, 1000, 9000])
@pytest.mark.parametrize("width, other", [(QUICK, 0.5), (FINE, 0.7)])
def test_odd_bits_tell_how_similar_two_sets_are(size, width, other):
    sketch, rng, seen = OddSketch(width), np.random.default_rng(size), {0.8: [], other: []}
    for similarity, found in seen.items():
        for _ in range(60):
            shared = round(size * similarity)
            values = rng.integers(0, 2**64, size, dtype=np.uint64)
            own = (size - shared) // 2
            a, b = (sketch(np.concatenate([values[:shared], part])) for part in (values[shared:shared + own], values[shared + own:]))
            found.append(int(np.bitwise_count((a[0] ^ b[0]).view(np.uint64)).sum()))
            assert similarity < 0.8 or set(a[1]) & set(b[1])
    assert max(seen[0.8]) <= width.most_odd_bits()
    assert size < 50 or np.mean(seen[other]) > width.most_odd_bits()


def test_groups_equal_brute_force(spark):
    rows, passage = [], prose(999, 80)
    for g in range(12):  # families with every degree of likeness around the threshold
        base = prose(g, 60 + 40 * g)
        rows += [(100 * g + i, edited(base, i, i % (3 + g))) for i in range(14)]
    rows += [(5000 + i, " ".join(prose(i, 40) + passage)) for i in range(40)]  # a passage that many share
    rows += [(6000 + i, " ".join(prose(77, 90)).upper() if i % 2 else " ".join(prose(77, 90))) for i in range(50)]
    rows += [(1, None), (2, ""), (3, " \n "), (4, "one two"), (7, "One  two"), (8, "one two three"), (9, "é"), (None, "é"), (None, "alone here"),
             (20, "again and again and again it comes"), (20, "again and again and again it comes"),
             (30, " ".join(prose(5, 30_000))), (31, edited(prose(5, 30_000), 1, 50))]
    random.Random(3).shuffle(rows)
    docs = documents(spark, rows).selectExpr("*", "1 AS n", "2 AS _row", "3 AS fp1", "4 AS component", "5 AS bands")
    got = [tuple(r) for r in duplicate_report(docs).collect()]
    assert sorted(got, key=repr) == brute([r if r[0] is not None else (None, r[1]) for r in rows])


def test_a_large_group_of_near_copies_is_one_group(spark, monkeypatch):
    words = prose(9, 100)
    rows = [(i, edited(words, i, 2)) for i in range(600)]
    assert {r["component_id"] for r in duplicate_report(documents(spark, rows)).collect()} == {0}


def test_empty_table(spark):
    assert duplicate_report(documents(spark, [])).count() == 0
