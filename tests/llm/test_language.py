import random

from texts import documents

from riskbook.llm.language import codewords, held_out_languages

SYLLABLES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ein", "er"], "cc": ["ñe", "ción", "los", "que"]}


def invented(seed, lang, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 7, 30):
        code = codewords(n)
        apart = [(code[i] != code[j]).sum() for i in range(n) for j in range(i)]
        assert code.shape[0] == n and min(apart) >= (1 if n == 2 else code.shape[1] // 4)


def test_held_out_accuracy_and_odd_texts(spark):
    rows = [(i, invented(i, lang), lang if i % 9 else None, "s") for i in range(600) for lang in [sorted(SYLLABLES)[i % 3]]]
    odd = [(1000, None, "aa", "s"), (1001, "", "aa", None), (1002, "12 !?", "bb", "s"), (1003, "k", None, "s"),
           (None, invented(1, "aa"), None, "s"), (1004, invented(5, "bb", 30_000), None, "s")]
    got = held_out_languages(documents(spark, rows + odd)).collect()
    assert len(got) == len(rows) + len(odd)
    by_id = {r["doc_id"]: r for r in got}
    held = [r for r in got if r["held_out"] and r["doc_id"] < 1000]
    assert 100 < len(held) < 200
    assert all(r["lang_pred"] == sorted(SYLLABLES)[r["doc_id"] % 3] and 0 < r["score"] <= 1 for r in held)
    assert [by_id[i]["lang_pred"] for i in (1000, 1001, 1002)] == ["und"] * 3
    assert by_id[1003]["lang_pred"] in SYLLABLES
    assert by_id[None]["lang_pred"] == "aa" and by_id[1004]["lang_pred"] == "bb"


def test_mixed_text_is_flagged(spark):
    from riskbook.llm.language import learn_languages, with_language

    rows = [(i, invented(i, lang), lang, "s") for i in range(300) for lang in [sorted(SYLLABLES)[i % 3]]]
    model = learn_languages(documents(spark, rows))
    mixed = [(1, " ".join(invented(7, lang) for lang in SYLLABLES), None, "s"), (2, invented(8, "bb"), None, "s")]
    flags = {r["doc_id"]: r["ambiguous"] for r in with_language(documents(spark, mixed), model).collect()}
    assert flags == {1: True, 2: False}


def test_empty_and_unlabelled_tables(spark):
    assert held_out_languages(documents(spark, [])).count() == 0
    rows = held_out_languages(documents(spark, [(1, "abc", None, "s")])).collect()
    assert [(r["lang_pred"], r["score"]) for r in rows] == [("und", 0.0)]
