import hashlib
import re

from texts import documents, prose

from riskbook.llm.decontamination import contamination_report, drop_contaminated

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    out = []
    for doc_id, text in docs:
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            size = min(10, len(p))
            for i in range(len(p) - size + 1) if size else ():
                for j in range(len(words) - size + 1):
                    if words[j:j + size] == p[i:i + size]:
                        hit |= set(range(j, j + size))
                        found.add(str(item))
        out.append((doc_id, len(words), len(hit), len(found),
                    hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=repr)


def cases():
    a, b, c = prose(1, 30), prose(2, 14), prose(3, 4)
    items = [(7, " ".join(a)), (10, " ".join(b)), (9, "Über, " + " ".join(c)), (11, None), (12, "..."),
             (13, " ".join(a)), (14, "q1")]
    docs = [
        (1, " ".join(prose(4, 50) + a[3:15] + prose(5, 20))),  # three windows of item 7
        (2, " ".join(a[:9])),  # one word short of a window
        (3, "-".join(b).upper() + " !"), (4, None), (5, ""), (6, "über " + " ".join(c) + " x q1"),
        (8, " ".join(a[:12] + a[5:20])), (8, " ".join(a[:12] + a[5:20])), (None, " ".join(b[2:13])),
        (15, " ".join(prose(6, 30_000) + b)), (16, "  ".join(a)),
    ]
    return docs, items


def test_report_equals_brute_force(spark):
    docs, items = cases()
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r)[:6] for r in contamination_report(documents(spark, docs), bench).collect()]
    assert sorted(got, key=repr) == brute(docs, items)


def test_contaminated_rows_go_and_columns_stay(spark):
    docs, items = cases()
    table = documents(spark, docs).withColumnRenamed("n_chars", "fp1").selectExpr("*", "1 AS items", "2 AS _row")
    kept = drop_contaminated(table, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(d for d, *_, bad in brute(docs, items) if not bad)


def test_empty_tables(spark):
    docs, items = cases()
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert contamination_report(documents(spark, []), bench).count() == 0
    clean = contamination_report(documents(spark, docs), bench.limit(0)).collect()
    assert len(clean) == len(docs) and not any(r["contaminated"] for r in clean)
