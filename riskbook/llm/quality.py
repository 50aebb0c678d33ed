"""Quality rules with thresholds learned per language and source.

Every document gets a few text measures. Two base rules are absolute: fewer
than 50 words, or more than half of the words inside repeated three-word
runs. All other limits adapt: a KLL quantile sketch of each measure is built
per (language, source), the sketches are merged per language and for the
whole corpus, and a document is rejected when a measure lies beyond the
upper fence of its own group. Only Spark's native functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.llm.storage import fingerprint, finished, lookup_join, stored

MIN_WORDS = 50
RUN = 3
SPACES = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Share measures that the adaptive limits watch, each with the least spread
#: that a group is credited with, so that uniform groups do not reject noise.
MEASURES = {"symbol_share": 0.01, "dup_line_share": 0.10, "repeat_share": 0.10,
            "word_length": 1.0}
FENCE = 4.0
PRIOR_DOCS = 200
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _replace_each(text: Column, characters: str, by: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(by))
    return text


def _covered(positions: Column) -> Column:
    """Words covered by the three-word runs that start at the sorted ``positions``."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        positions, start,
        lambda acc, p: F.struct((acc["n"] + p + RUN - F.greatest(p, acc["end"])).alias("n"),
                                (p + RUN).alias("end")),
        lambda acc: acc["n"])


def repeated_words(w: Column) -> Column:
    """How many words of ``w`` lie in a three-word run that occurs twice or more.

    Runs are compared by 64-bit hash. Only texts that hold an equal pair at
    all go on to sort their runs with positions.
    """
    hashes = F.transform(F.slice(w, 1, F.greatest(F.size(w) - (RUN - 1), F.lit(0))),
                         lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    def repeats(s: Column) -> Column:
        found = F.filter(s, lambda x, i: (F.get(s, i - 1)["h"].eqNullSafe(x["h"])
                                          | F.get(s, i + 1)["h"].eqNullSafe(x["h"])))
        return _covered(F.sort_array(F.transform(found, lambda x: x["i"])))

    def count(h: Column) -> Column:
        runs = F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))
        return (F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
                .otherwise(_let(F.sort_array(runs), repeats)))

    return _let(hashes, count)


def text_counts(text: Column) -> Column:
    """Struct of ``COUNTS`` and ``n_lines`` (lines that hold a word); null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^ {SPACES}]"))
    by_lines = _let(lines, lambda x: F.struct(
        F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("d")))
    symbols = F.length(text) - F.length(_replace_each(text, SYMBOLS, ""))

    def counts(spaced: Column) -> Column:
        w = F.array_remove(F.split(spaced, " "), "")
        return F.struct(_let(w, lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("r"))).alias("w"),
                        F.length(F.replace(spaced, F.lit(" "), F.lit(""))).alias("chars"),
                        by_lines.alias("l"), symbols.alias("s"))

    return _let(_let(_replace_each(text, SPACES, " "), counts), lambda x: F.struct(
        x["w"]["n"].cast("long").alias("n_words"),
        x["chars"].cast("long").alias("word_chars"),
        x["s"].cast("long").alias("n_symbols"),
        x["l"]["d"].cast("long").alias("n_dup_lines"),
        x["w"]["r"].cast("long").alias("n_repeat_words"),
        x["l"]["n"].cast("long").alias("n_lines")))


def _measures(c: Column) -> dict[str, Column]:
    share = lambda a, b: c[a] / F.greatest(c[b], F.lit(1))
    return {"symbol_share": share("n_symbols", "word_chars"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"),
            "word_length": share("word_chars", "n_words")}


def _group_key(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("\u0000")).alias(f"{column}_key")


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with one added struct ``_q``: counts, measures, group keys and the base verdict."""
    c = F.col("_c")
    failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > 50 * c["n_words"])
    return (docs.withColumn("_c", text_counts(F.col("text")))
            .withColumn("_q", F.struct("_c.*", *(v.alias(k) for k, v in _measures(c).items()),
                                       _group_key("lang"), _group_key("source"), failed.alias("base_failed")))
            .drop("_c"))


def learned_limits(marks: DataFrame) -> DataFrame:
    """Upper limit of each measure per (lang_key, source_key).

    ``marks`` holds the fields of ``_q``. The fence of a group is its 75 %
    quantile plus ``FENCE`` times its interquartile range. A group's fence
    weighs ``n / (n + PRIOR_DOCS)`` against that of its language, and a
    language's likewise against the whole corpus, so small groups lean on
    larger ones without a switch by size. Documents that fail the base rules
    teach nothing.
    """
    sound = marks.filter(~F.col("base_failed"))
    groups = stored(sound.groupBy("lang_key", "source_key").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)), "quality-sketches")

    def fences(merged: DataFrame, to: str) -> DataFrame:
        def fence(m: str, least: float) -> Column:
            at = lambda q: F.kll_sketch_get_quantile_double(F.col(m), F.lit(q))
            return at(0.75) + FENCE * F.greatest(at(0.75) - at(0.25), F.lit(least))
        return merged.select(*(k for k in ("lang_key", "source_key") if k in merged.columns),
                             F.col("n").alias(f"n_{to}"),
                             *(fence(m, least).alias(f"{m}_{to}") for m, least in MEASURES.items()))

    merge = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]
    own = fences(groups, "own")
    by_lang = fences(groups.groupBy("lang_key").agg(*merge), "lang")
    overall = fences(groups.agg(*merge).filter(F.col("n") > 0), "all").first()  # one row of numbers

    def limit(m: str) -> Column:
        mix = lambda n, a, b: (F.col(n) * a + PRIOR_DOCS * b) / (F.col(n) + PRIOR_DOCS)
        return mix("n_own", F.col(f"{m}_own"), mix("n_lang", F.col(f"{m}_lang"), F.lit(overall[f"{m}_all"] if overall else None)))

    return own.join(by_lang, "lang_key").select(
        "lang_key", "source_key", *(limit(m).cast("double").alias(f"max_{m}") for m in MEASURES))


def judged(marks: DataFrame, limits: DataFrame) -> DataFrame:
    """``marks`` with ``kept``: base rules passed and no measure beyond its group's limit."""
    within = F.lit(True)
    for m in MEASURES:
        within = within & (F.col(m) <= F.coalesce(F.col(f"max_{m}"), F.lit(float("inf"))))
    return (lookup_join(marks, limits, ["lang_key", "source_key"])
            .withColumn("kept", ~F.col("base_failed") & within))


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``base_failed``, ``kept`` and its limits.

    The texts are read once; the narrow measures are stored, the limits
    learned from them and joined back. Null texts count as empty (and fail),
    null languages and sources form groups of their own, repeated rows are
    judged alike, and an empty table gives an empty report.
    """
    marks = stored(measured(docs.select("doc_id", "text", "lang", "source"))
                   .select("doc_id", "_q.*"), "quality-measures")
    return judged(marks, stored(learned_limits(marks), "quality-limits")).select(
        "doc_id", *COUNTS, "base_failed", "kept", "n_lines", *MEASURES,
        *(f"max_{m}" for m in MEASURES))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the quality rules keep.

    Every text is counted once. The rejected texts are stored by name and
    taken out; one text may pass in one language or source and fail in another.
    """
    names = ["fp1", "fp2", "lang_key", "source_key"]

    def rejected() -> DataFrame:
        marks = stored(measured(docs.select("text", "lang", "source")).select(*fingerprint(F.col("text")), "_q.*"), "quality-measures")
        return (judged(marks, stored(learned_limits(marks), "quality-limits"))
                .filter(~F.coalesce("kept", F.lit(False))).select(*names).distinct())

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")
    named = docs.select(row, *fingerprint(F.col("text")), _group_key("lang"), _group_key("source"))
    return lookup_join(named, finished(docs.sparkSession, rejected, "rejected-texts"), names, "left_anti").select("_row.*")
