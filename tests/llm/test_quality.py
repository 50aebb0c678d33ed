import re
from collections import Counter

from texts import documents, prose

from riskbook.llm.quality import keep_good_documents, quality_report


def brute(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    hit = {i + j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(hit))


def cases():
    good = [(i, " ".join(prose(i, 120))) for i in range(60)]
    odd = [(100, None), (101, ""), (102, " \t\n\x0b\x0c\r "), (103, "a b c a b c a b"), (104, "é ü x\ny\ny\n \n \n"),
           (105, " ".join(["a b c d"] * 40)), (106, "$$ ".join(prose(7, 100))), (106, "$$ ".join(prose(7, 100))),
           (107, "\n".join(prose(8, 30_000))), (None, " ".join(prose(9, 90)))]
    return good + odd


def test_counts_equal_brute_force(spark):
    rows = [(d, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else "web") for i, (d, t) in enumerate(cases())]
    got = quality_report(documents(spark, rows)).collect()
    counts = sorted(((r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
                     for r in got), key=repr)
    assert counts == sorted(((d, *brute(t)) for d, t, *_ in rows), key=repr)
    for r in got:
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_limits_adapt_to_each_source(spark):
    # A markup-heavy source: its usual symbol share would be junk elsewhere.
    wiki = [(i, " ".join(w + "|" * (j % 3) for j, w in enumerate(prose(i, 100))), "en", "wiki") for i in range(1000, 3000)]
    news = [(i, " ".join(prose(i, 100)), "en", "news") for i in range(2000)]
    odd = [(5000, " ".join(w + "|" for w in prose(1, 100)), "en", "news")]
    kept = {r["doc_id"] for r in quality_report(documents(spark, wiki + news + odd)).filter("kept").collect()}
    assert 5000 not in kept and kept >= {r[0] for r in wiki + news}


def test_filter_keeps_columns_and_clean_documents(spark):
    docs = documents(spark, cases()).selectExpr("*", "1 AS n_words", "2 AS _row", "3 AS kept", "4 AS lang_key")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert ids >= set(range(60)) | {None} and not ids & {100, 101, 102, 103, 104, 105, 106}


def test_empty_table(spark):
    assert quality_report(documents(spark, [])).count() == 0
    assert keep_good_documents(documents(spark, [])).count() == 0
