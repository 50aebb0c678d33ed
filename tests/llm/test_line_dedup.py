import random

from texts import documents, prose

from riskbook.llm.line_dedup import _maybe_similar, drop_repeated_lines, with_bands


def line(seed, n=30):
    return " ".join(f"{w}word" for w in prose(seed, n))


def test_one_line_of_each_group_stays(spark):
    near = line(1).replace(line(1).split()[20], "changed")
    rows = [(1, f"{line(1)}\n\n{line(2)}"), (2, f"{line(3)}\n{line(1).upper()}  \n{near}"), (3, f"{line(2)}\n{line(1)}"),
            (4, None), (5, ""), (6, " \n "), (7, f"{line(4)}\n{line(4)}\nshort"), (8, "short\nshort one"), (None, line(5)),
            (9, line(5)), (10, line(6, 20_000)), (11, line(7)), (11, line(7))]
    docs = documents(spark, rows).selectExpr("*", "1 AS id", "2 AS lines", "3 AS fp1", "4 AS _text")
    out = drop_repeated_lines(docs)
    assert out.columns == docs.columns
    got = sorted(((r["doc_id"], r["text"], r["n_chars"]) for r in out.collect()), key=repr)
    want = [(1, f"{line(1)}\n\n{line(2)}"), (2, line(3)), (4, None), (5, ""), (6, " \n "), (7, f"{line(4)}\nshort"),
            (8, "short one"), (None, line(5)), (10, line(6, 20_000)), (11, line(7)), (11, line(7))]
    assert got == sorted(((d, t, len(t or "")) for d, t in want), key=repr)


def test_large_group_of_near_copies_leaves_one(spark):
    words = line(9, 60).split()
    rows = [(i, " ".join(words[:i % 60] + [f"edit{i}"] + words[i % 60 + 1:])) for i in range(400)]
    assert [r["doc_id"] for r in drop_repeated_lines(documents(spark, rows)).collect()] == [0]


def test_one_changed_word_or_character_is_a_near_copy(spark):
    words = prose(3, 19)
    chinese = "".join(chr(0x4E00 + 37 * i % 5000) for i in range(80))  # made-up characters without spaces
    rows = [(1, " ".join(words)), (2, " ".join([*words[:9], "other", *words[10:]])), (3, chinese), (4, chinese[:40] + "\u3042" + chinese[41:])]
    assert sorted(r["doc_id"] for r in drop_repeated_lines(documents(spark, rows)).collect()) == [1, 3]


def test_lines_that_differ_behind_a_long_common_word_start_stay(spark):
    lead = "read the full statement of the board here: https://example.org/"  # made-up links
    rows = [(1, f"{lead}annual-results-{'-'.join(prose(1, 20))}"), (2, f"{lead}annual-report-{'-'.join(prose(2, 20))}")]
    assert drop_repeated_lines(documents(spark, rows)).count() == 2


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def _similarity(a, b):
    a, b = ({x[i:i + 5] for i in range(len(x) - 4)} for x in (a, b))
    return len(a & b) / (len(a | b) or 1)


def _edited(text, changes, rng):
    for _ in range(changes):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice("bcdfg") + text[at + 1:]
    return text.strip()


def test_lines_at_the_threshold_share_a_band(spark):
    rng = random.Random(5)
    pairs = []
    while len(pairs) < 400:
        first = line(rng.random(), rng.randrange(5, 40))
        second = _edited(first, rng.randrange(1, 8), rng)
        if 0.8 <= _similarity(first, second) < 0.86:
            pairs.append((first, second))
    rows = spark.createDataFrame([(i, t) for i, pair in enumerate(pairs) for t in pair], "pair int, normal string")
    buckets = {}
    for r in with_bands(rows).collect():
        buckets.setdefault(r["pair"], []).append(set(r["buckets"]))
    assert sum(bool(a & b) for a, b in buckets.values()) >= 0.97 * len(pairs)


def test_same_lines_as_comparing_every_pair(spark):
    rng = random.Random(8)
    lines = [line(i, 12) for i in range(40)]
    rows = [(i, _edited(rng.choice(lines), rng.choice((0, 1, 2, 9)), rng)) for i in range(200)]
    group = {i: i for i, _ in rows}
    for i, a in rows:
        for j, b in rows[:i]:
            if group[i] != group[j] and (a == b or _similarity(a, b) >= 0.8):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    kept = {r["doc_id"] for r in drop_repeated_lines(documents(spark, rows)).collect()}
    assert kept == set(group.values())


def test_sketches_tell_unrelated_lines_from_similar_ones(spark):
    rng = random.Random(6)
    texts = [line(i, 40) for i in range(300)]
    rows = [(i, t, _edited(t, 3, rng), texts[i - 1]) for i, t in enumerate(texts)]
    every = spark.createDataFrame(rows, "i int, own string, near string, other string")
    side = lambda c: with_bands(every.selectExpr("i", f"{c} AS normal")).selectExpr("i", f"sketch AS {c}sketch")
    both = side("own").join(side("near"), "i").join(side("other"), "i")
    got = both.select(_maybe_similar("own", "near").alias("near"), _maybe_similar("own", "other").alias("other")).collect()
    assert sum(r["near"] for r in got) >= 297
    assert sum(r["other"] for r in got) <= 30


def test_no_similar_pair_is_turned_away_and_half_alike_lines_are(spark):
    rng = random.Random(7)
    words = prose(11, 400)
    texts = [" ".join(rng.sample(words, rng.randrange(8, 45))) for _ in range(300)]
    half = [" ".join([*t.split()[:len(t.split()) * 2 // 3], *rng.sample(words, len(t.split()) // 3)]) for t in texts]
    rows = [(i, t, _edited(t, rng.randrange(1, 6), rng), half[i]) for i, t in enumerate(texts)]
    every = spark.createDataFrame(rows, "i int, own string, near string, half string")
    side = lambda c: with_bands(every.selectExpr("i", f"{c} AS normal")).selectExpr("i", f"sketch AS {c}sketch")
    both = side("own").join(side("near"), "i").join(side("half"), "i")
    got = both.select("i", _maybe_similar("own", "near").alias("near"), _maybe_similar("own", "half").alias("half")).collect()
    assert all(r["near"] for r in got if _similarity(rows[r["i"]][1], rows[r["i"]][2]) >= 0.8)
    assert sum(r["half"] for r in got if _similarity(rows[r["i"]][1], rows[r["i"]][3]) < 0.7) <= 15
