"""Language identification by error-correcting output codes.

Every language has a codeword. For each of its bits, a naive Bayes classifier over byte n-grams tells the
languages with a one from those with a zero. The language whose codeword costs least under the logistic
loss of all margins is the prediction; a close runner-up flags it as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: N-grams of three bytes share this many counters.
BUCKETS = 1 << 16
#: The most frequent labels are learned, which bounds the model.
MAX_LANGUAGES = 256
#: A prediction below this share of the weight of all languages is ambiguous.
SURE = 0.7
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
#: ASCII letters in lower case, all other ASCII as a space.
_FOLD = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
_CHUNK = 1 << 20


def _ngrams(text: str) -> np.ndarray:
    """The counter of every three-byte window of the whole text."""
    data = np.frombuffer(b" " + text.lower().encode().translate(_FOLD) + b" ", np.uint8).astype(np.uint32)
    return ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(16)).astype(np.intp)


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language. Up to six languages have every way of splitting them in two as
    a column, more have random ones: fifteen for each doubling."""
    if languages <= 6:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1, -1)
    random = np.random.default_rng(1)
    while True:
        code = random.choice([-1, 1], (languages, 15 * (languages - 1).bit_length()))
        if len(np.unique(code, axis=0)) == languages and (np.abs(code.sum(axis=0)) < languages).all():
            return code


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: each n-gram's log-odds for every bit of the ``code`` of ``languages``."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its share of the weight of all languages, and whether that leaves doubt."""
        if not self.languages or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0, True
        grams = _ngrams(text)
        odds = np.zeros(self.code.shape[1])
        for at in range(0, len(grams), _CHUNK):
            odds += self.weights[grams[at : at + _CHUNK]].sum(axis=0, dtype=np.float64)
        loss = np.logaddexp(0, -self.code * (odds / np.sqrt(len(grams)))).sum(axis=1)
        share = np.exp(loss.min() - loss)
        best = int(loss.argmin())
        score = float(share[best] / share.sum())
        return self.languages[best], score, score < SURE


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from every row's ``text`` and ``lang``; rows without either are left out.

    Tasks count n-grams per language, and the sums reach the driver: at most BUCKETS numbers for each of
    MAX_LANGUAGES languages. Each language weighs the same, whatever its number of documents.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    common = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()
    names = tuple(sorted(r["lang"] for r in common))
    if not names:
        return LanguageModel((), codewords(0), np.zeros((BUCKETS, 0), np.float32))
    number = {name: i for i, name in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}

        def add(language: int, parts: list[np.ndarray]) -> None:
            totals.setdefault(language, np.zeros(BUCKETS, np.int64))
            totals[language] += np.bincount(np.concatenate(parts), minlength=BUCKETS)

        for batch in batches:
            held: dict[int, list[np.ndarray]] = {}
            for text, lang in zip(batch["text"], batch["lang"]):
                language = number.get(lang.as_py())
                if language is not None:
                    held.setdefault(language, []).append(_ngrams(text.as_py()))
                    if sum(map(len, held[language][-64:])) > _CHUNK or len(held[language]) == 64:
                        add(language, held.pop(language))
            for language, parts in held.items():
                add(language, parts)
        for language, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([language]), pa.array([total.tolist()])], names=["language", "counts"])

    # One row of counters per task and language; each position is then summed on its own.
    found = rows.mapInArrow(count, "language long, counts array<long>").select("language", F.posexplode("counts")).where("col > 0")
    sums = found.groupBy("language", "pos").agg(F.sum("col").alias("n")).toArrow()
    counts = np.zeros((len(names), BUCKETS))
    counts[sums["language"].to_numpy(), sums["pos"].to_numpy()] = sums["n"].to_numpy()
    share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    code = codewords(len(names))
    ones, zeros = (code > 0).astype(float), (code < 0).astype(float)
    weights = np.log((share.T @ ones) / ones.sum(axis=0)) - np.log((share.T @ zeros) / zeros.sum(axis=0))
    return LanguageModel(names, code, weights.astype(np.float32))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """``lang``, ``score`` (0 to 1) and ``ambiguous`` for each whole text. Without a letter, or null: ``und``."""

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        found = list(zip(*(model.predict(t.as_py()) for t in texts))) or [(), (), ()]
        kinds = (pa.string(), pa.float64(), pa.bool_())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(found, kinds)], ["lang", "score", "ambiguous"])

    return predict(text)
