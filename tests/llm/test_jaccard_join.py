import random
import re

from texts import documents, prose

from riskbook.llm.jaccard_join import keep_one_of_each_group, similarity_report


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute(rows):
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    ids = {k: min((d for (d, _), x in zip(rows, label) if x == k and d is not None), default=None) for k in set(label)}
    return sorted(((d, len(s), ids[k]) for (d, _), s, k in zip(rows, sets, label)), key=repr), len(ids)


def edited(words, seed, n):
    rng, out = random.Random(seed), list(words)
    for _ in range(n):
        out[rng.randrange(len(out))] = f"edit{rng.random()}"
    return " ".join(out)


def cases():
    rows, passage = [], prose(999, 80)
    for g in range(12):  # families with every degree of likeness around the threshold
        base = prose(g, 60 + 40 * g)
        rows += [(100 * g + i, edited(base, i, i % (3 + g))) for i in range(14)]
    rows += [(5000 + i, " ".join(prose(i, 40) + passage)) for i in range(40)]  # a passage that many share
    rows += [(6000 + i, " ".join(prose(77, 90)).upper() if i % 2 else " ".join(prose(77, 90))) for i in range(50)]
    rows += [(1, None), (2, ""), (3, " \n "), (4, "one two"), (7, "One  two"), (8, "one two three"), (9, "é"),
             (None, "é"), (None, "alone here"), (20, "again and again and again it comes"), (20, "again and again and again it comes"),
             (30, " ".join(prose(5, 30_000))), (31, edited(prose(5, 30_000), 1, 50))]
    random.Random(3).shuffle(rows)
    return rows


def test_components_equal_brute_force(spark):
    rows = cases()
    got = [tuple(r)[:3] for r in similarity_report(documents(spark, rows)).collect()]
    assert sorted(got, key=repr) == brute(rows)[0]


def test_one_row_of_each_group_stays(spark):
    rows = cases()
    docs = documents(spark, rows).selectExpr("*", "1 AS n", "2 AS _row", "3 AS fp1", "4 AS component")
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == brute(rows)[1]


def test_empty_table(spark):
    assert similarity_report(documents(spark, [])).count() == 0
    assert keep_one_of_each_group(documents(spark, [])).count() == 0
