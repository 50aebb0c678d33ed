"""Language identification by error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit weighs
the byte trigrams of a text and says which side of the bit it is on; the
language whose codeword loses least, each bit weighted by how well it tells
that language's side, is the answer. The classifiers are log-odds of trigram
frequencies, so learning is one distributed count over all labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.llm.wordhash import text_blocks

FEATURES = 1 << 13
ROWS = 256
EXHAUSTIVE = 7
AMBIGUOUS = 0.9
UNDETERMINED = "und"
_SMOOTHING = 1e-7

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def trigram_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """``(first row, counts)``: hashed byte trigrams of at most ``ROWS`` texts at a time, by text."""
    for first, data, offsets in text_blocks(column):
        form = _LETTERS[data].astype(np.uint32)
        code = (form[:-2] << 16 | form[1:-1] << 8 | form[2:]) * np.uint32(2654435761) >> np.uint32(19)
        for row in range(0, len(offsets) - 1, ROWS):
            bounds = offsets[row:row + ROWS + 1]
            n = len(bounds) - 1
            lengths = np.maximum(np.diff(bounds) - 2, 0)
            at = np.arange(lengths.sum()) + np.repeat(bounds[:-1] - (np.cumsum(lengths) - lengths), lengths)
            bins = np.repeat(np.arange(n) * FEATURES, lengths) + code[at]
            yield first + row, np.bincount(bins, minlength=n * FEATURES).reshape(n, FEATURES)


def codewords(n: int, seed: int = 1) -> np.ndarray:
    """A matrix of ``n`` rows of +1 and -1 that differ in many places.

    Up to ``EXHAUSTIVE`` languages get all distinct splits in two; more get
    the best of 100 random codes of ``15 log2 n`` bits.
    """
    if n <= EXHAUSTIVE:
        splits = [[(s >> k & 1) * 2 - 1 for k in range(n)] for s in range(1, 1 << max(n - 1, 0))]
        return np.array(splits, dtype=float).reshape(len(splits), n).T
    rng, bits = np.random.default_rng(seed), 15 * int(np.ceil(np.log2(n)))
    draws = (rng.integers(0, 2, (n, bits)) * 2.0 - 1 for _ in range(100))
    usable = (d for d in draws if (np.abs(d.sum(axis=0)) < n).all())
    return max(usable, key=lambda d: -(d @ d.T - 2 * bits * np.eye(n)).max())


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, the trigram weights of each bit and the bits' weights by language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    scale: np.ndarray
    trust: np.ndarray

    @classmethod
    def from_counts(cls, languages: list[str], counts: np.ndarray) -> LanguageModel:
        """Fit from a (language, feature) matrix of trigram counts."""
        codes = codewords(len(languages))
        share = (counts + _SMOOTHING * counts.sum(axis=1, keepdims=True) + 1e-300)
        share = share / share.sum(axis=1, keepdims=True)
        side = lambda s: (codes == s).T @ share / np.maximum((codes == s).sum(axis=0), 1)[:, None]
        weights = np.log(side(1) / side(-1)).T if codes.size else np.zeros((FEATURES, 0))
        expected = codes * (share @ weights)  # how far a language's own texts lie on their side of a bit
        trust = np.maximum(expected, 1e-6)
        return cls(languages, codes, weights, np.abs(expected).sum(axis=0) / max(len(languages), 1) + 1e-9,
                   trust / np.maximum(trust.sum(axis=1, keepdims=True), 1e-9))

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language of each text, and its score between 0 and 1."""
        margin = counts @ self.weights / np.maximum(counts.sum(axis=1, keepdims=True), 1) / self.scale
        loss = np.exp(-np.clip(margin[:, None, :] * self.codes, -4, 4))
        total = (loss * self.trust).sum(axis=2) * self.codes.shape[1]
        odds = np.exp(total.min(axis=1, keepdims=True) - total)
        best = odds.argmax(axis=1)
        return best, odds[np.arange(len(best)), best] / odds.sum(axis=1)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Fit on every row of ``labelled`` (``text, lang``) that has both."""
    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for first, counts in trigram_counts(batch["text"]):
                own = langs[first:first + len(counts)]
                for lang in set(own):
                    total[lang] = total.get(lang, 0) + counts[own == lang].sum(axis=0)
        for lang, n in total.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(n[at])],
                                             ["lang", "feature", "n"])

    rows = (labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
            .mapInArrow(count, "lang string, feature long, n long")
            .groupBy("lang", "feature").agg(F.sum("n").alias("n"))
            .toArrow())  # at most FEATURES rows per language
    languages = sorted(set(rows["lang"].to_pylist()))
    counts = np.zeros((len(languages), FEATURES))
    place = {lang: i for i, lang in enumerate(languages)}
    counts[[place[x] for x in rows["lang"].to_pylist()], rows["feature"].to_numpy()] = rows["n"].to_numpy()
    return LanguageModel.from_counts(languages, counts)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` and any other columns but ``text`` of ``docs``.

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text when the model knows no language. ``ambiguous`` marks scores under
    ``AMBIGUOUS``.
    """
    rest = [c for c in docs.columns if c != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*rest).alias("_row"), "text",
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters"))

    def predict(batches):
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            best, score = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
            for first, counts in trigram_counts(batch["text"]) if model.languages else ():
                part = slice(first, first + len(counts))
                best[part], score[part] = model.predict(counts)
            bare = ~np.array(batch["_letters"].to_pylist(), dtype=bool)
            best[bare], score[bare] = len(names) - 1, 0.0
            yield pa.RecordBatch.from_arrays([batch["_row"], pa.array(names[best], pa.string()), pa.array(score)],
                                             ["_row", "lang_pred", "score"])

    kinds = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in docs.select(*rest).schema)
    return (rows.mapInArrow(predict, f"_row struct<{kinds}>, lang_pred string, score double")
            .select("_row.*", "lang_pred", "score", (F.col("score") < AMBIGUOUS).alias("ambiguous")))


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every document, learning from three quarters of them.

    A document is held out when the CRC-32 of its id as text leaves 2 when
    divided by 4 (a null id is not); ids, sources and labels play no part in
    a prediction.
    """
    out = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.filter(~out))
    return with_language(docs.select("doc_id", out.alias("held_out"), "text"), model)
