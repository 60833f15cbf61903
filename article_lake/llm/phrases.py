"""Phrases that occur often, and how strongly their words belong together, per language.

A sample of the text proposes phrases. A pass over everything then counts, exactly, every word and every
phrase whose two parts without the first and without the last word are proposed: that is all proposed
phrases and all that border on them. A frequent phrase that was not proposed may hide longer ones, so it
joins the proposals and another pass counts what it opened up, until a pass brings no such surprise.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from article_lake.session import run_folder

#: Most words of a phrase.
LONGEST = 5
#: The sample takes the phrases that start at this share of all words.
SAMPLE = 1 / 8
#: Bytes of text counted together in a task before its counts leave.
GROUP_BYTES = 6_000_000
ROWS_AT_ONCE = 100
#: The set of proposals is a Bloom filter of at most 2**8 parts with 2**20 bits each, 32 MB. Too many phrases for
#: it only cause needless counting.
PART_BITS, MOST_PARTS = 20, 8

_STOP = "."


class Proposals:
    """A set of phrase codes that may hold some codes too many, but misses none."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.parts = len(bits) * 8 >> PART_BITS

    def holds(self, codes: np.ndarray) -> np.ndarray:
        part = _part(codes, self.parts)
        found = np.ones(len(codes), bool)
        for bit in _places(codes):
            at = (part << PART_BITS) + bit
            found &= (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
        return found


def _part(codes: np.ndarray, parts: int) -> np.ndarray:
    return (codes >> np.uint64(48)).astype(np.int64) % parts


def _places(codes: np.ndarray) -> list[np.ndarray]:
    """The two bits of each code inside its part."""
    return [(codes >> np.uint64(PART_BITS * i) & np.uint64((1 << PART_BITS) - 1)).astype(np.int64) for i in range(2)]


def _codes(words: list[np.ndarray]) -> np.ndarray:
    """One code for each phrase, from the codes of its words."""
    code = np.zeros(len(words[0]), np.uint64)
    for word in words:
        code = (code ^ word) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
    return code


def _phrase_code(lang: str, phrase: str) -> Column:
    """The codes of columns of languages and phrases."""

    @F.arrow_udf("long")
    def code(langs: pa.Array, phrases: pa.Array) -> pa.Array:
        rows = zip(langs.to_pylist(), phrases.to_pylist())
        codes = [_codes([word[None] for word in _word_codes(lang, pa.array(phrase.split(" ")))]) for lang, phrase in rows]
        return pa.array(np.concatenate([*codes, np.zeros(0, np.uint64)]).view(np.int64))

    return code(lang, phrase).alias("code")


def _word_codes(lang: str, words: pa.Array) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()), np.uint64, len(words))


def _split(texts: list[pa.Array]) -> tuple[np.ndarray, pa.Array]:
    """All words in order as places in a list of distinct ones, of which the first ends a piece of text."""
    text = pc.replace_substring_regex(pc.ascii_lower(pa.chunked_array(texts).combine_chunks()), r"[.,;:!?\n-\r]", f" {_STOP} ")
    words = pc.ascii_split_whitespace(pc.binary_join_element_wise(text, _STOP, " ")).flatten()
    coded = pa.concat_arrays([pa.array([_STOP, ""]), words]).dictionary_encode()
    order = coded.indices.to_numpy()[2:]
    return np.where(order[order != 1] == 0, 0, order[order != 1] - 1), coded.dictionary.filter(pa.array(np.arange(len(coded.dictionary)) != 1))


def _phrases(
    order: np.ndarray, of_word: np.ndarray, now: Proposals, before: Proposals | None
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct phrases to count: for each length, their first places, codes, counts and whether ``now`` holds them.

    A phrase counts if ``now`` holds both its parts, unless ``before`` held both, too: then it has been
    counted.
    """

    at = np.flatnonzero(order)
    keys = order.astype(np.int64)[at]
    fresh = np.full(len(at), before is None)
    for length in range(1, LONGEST + 1):
        if not len(at):
            return
        _, first, back, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        place = at[first]
        codes = _codes([of_word[order[place + i]] for i in range(length)])
        good = now.holds(codes)
        known = before.holds(codes) & ~fresh[first] if before else np.zeros(len(codes), bool)
        yield length, place[fresh[first]], codes[fresh[first]], count[fresh[first]], good[fresh[first]]
        # The next length: places where a good phrase and the good one a word later overlap.
        part, is_good, is_known = np.zeros(len(order) + 1, np.int64), np.zeros(len(order) + 1, bool), np.zeros(len(order) + 1, bool)
        part[at], is_good[at], is_known[at] = back, good[back], known[back]
        at = np.flatnonzero(is_good[:-1] & is_good[1:])
        keys = part[at] * len(codes) + part[at + 1]
        fresh = ~(is_known[at] & is_known[at + 1])


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[pa.Array]]]:
    """The texts of each language, in groups of about GROUP_BYTES over all languages."""
    held: dict[str, list[pa.Array]] = defaultdict(list)
    size = 0
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):  # a batch may hold far more than a group
            part = batch.slice(at, ROWS_AT_ONCE)
            for lang in part["lang"].unique():
                held[lang.as_py()].append(part["text"].filter(pc.equal(part["lang"], lang)))
            size += part["text"].nbytes
            if size >= GROUP_BYTES:
                yield from held.items()
                held.clear()
                size = 0
    yield from held.items()


def _sample_codes(texts: DataFrame) -> DataFrame:
    """``code`` and count ``n`` of every phrase in a sample of the text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(TaskContext.get().partitionId())
        for lang, group in _by_language(batches):
            order, names = _split(group)
            words = _word_codes(lang, names)[order]
            at = np.flatnonzero((order != 0) & (random.random(len(order)) < SAMPLE))
            for length in range(1, LONGEST + 1):
                codes, counts = np.unique(_codes([words[at + i] for i in range(length)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts)], ["code", "n"])
                at = at[order[at + length] != 0]  # a text ends like a piece, so there is a next place

    return texts.mapInArrow(count, "code long, n long").repartition("code").groupBy("code").agg(F.sum("n").alias("n"))


def _proposals(codes: DataFrame, parts: int) -> Proposals:
    """The filter over a column of codes. Every part is made by its own task."""

    def fill(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << PART_BITS, np.uint8)
        found = table["code"].to_numpy().view(np.uint64)
        for at in _places(found):
            bits[at] = 1
        packed = np.packbits(bits, bitorder="little").tobytes()
        return pa.table({"part": table["part"][:1], "bits": pa.array([packed], pa.binary())})

    high = F.shiftrightunsigned("code", 48) % parts
    made = codes.select("code", high.alias("part")).groupBy("part").applyInArrow(fill, "part long, bits binary").collect()
    bits = np.zeros((parts, (1 << PART_BITS) // 8), np.uint8)
    for row in made:
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return Proposals(bits.ravel())


def _count(texts: DataFrame, now: Proposals, before: Proposals | None) -> DataFrame:
    """Exact counts of the phrases that ``now`` opens up and ``before`` did not: ``lang``, ``phrase``, ``words``,
    ``proposed`` and ``n``. The number of all words of a language stands at the empty phrase."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, group in _by_language(batches):
            order, names = _split(group)
            if before is None:
                yield _rows(lang, pa.array([""]), 0, np.ones(1, bool), np.array([np.count_nonzero(order)]))
            for length, place, _, counts, good in _phrases(order, _word_codes(lang, names), now, before):
                words = [names.take(pa.array(order[place + i])) for i in range(length)]
                phrases = pc.binary_join_element_wise(*words, " ") if length > 1 else words[0]
                yield _rows(lang, phrases, length, good, counts)

    counted = texts.mapInArrow(count, "lang string, phrase string, words int, proposed boolean, n long")
    # A task has added up its own counts, so what is left goes straight to where it is summed.
    return counted.repartition("lang", "phrase").groupBy("lang", "phrase").agg(*(F.first(c).alias(c) for c in ("words", "proposed")), F.sum("n").alias("n"))


def _rows(lang: str, phrases: pa.Array, words: int, proposed: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    n = len(phrases)
    columns = [pa.array([lang] * n, pa.string()), phrases, pa.array(np.full(n, words, np.int32)), pa.array(proposed), pa.array(counts.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "proposed", "n"])


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """Every phrase of up to LONGEST words that occurs ``least`` times or more in its language: ``lang``,
    ``phrase``, ``words``, ``n``. The row with the empty phrase has the number of all words.

    Words are separated by spaces and tabs, and phrases end at punctuation and line ends. A-Z counts as a-z,
    a null language as ``und``, and a null text as empty.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    # Of a phrase that is just frequent, the sample holds about SAMPLE * least; a sixth of that is enough to propose it.
    _sample_codes(texts).where(F.col("n") >= max(1, round(SAMPLE * least / 6))).select("code").write.parquet(f"{folder}/sample")
    codes = spark.read.schema("code long").parquet(f"{folder}/sample")
    parts = 1 << min(MOST_PARTS, max(0, (24 * codes.count() >> PART_BITS).bit_length()))
    passes: list[DataFrame] = []
    before = None
    while True:
        now = _proposals(codes, parts)
        path = f"{folder}/pass{len(passes)}"
        _count(texts, now, before).where((F.col("n") >= least) | (F.col("words") == 0)).write.parquet(path)
        passes.append(spark.read.parquet(path))
        missed = passes[-1].where(~F.col("proposed") & (F.col("words") < LONGEST))
        if missed.isEmpty():
            return reduce(DataFrame.unionAll, passes).select("lang", "phrase", "words", "n")
        codes, before = codes.unionAll(missed.select(_phrase_code("lang", "phrase"))), now


def _part_of(phrase: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(docs: DataFrame, least: int, most: int) -> DataFrame:
    """The ``most`` best phrases of two or more words per language, with ``rank``.

    A phrase that occurs ``a`` times scores ``floor(1000 * a * n / (l * r))`` at the cut into two parts, which
    occur ``l`` and ``r`` times among ``n`` words, where that is lowest. Phrases that only occur inside one longer
    phrase are left out. Ties go to the more frequent phrase, then by code point.
    """
    found = frequent_phrases(docs, least)
    totals = found.where("words = 0").select("lang", F.col("n").alias("total"))
    phrases = found.where("words > 0").select("lang", "phrase", "words", F.col("n").alias("a"))
    longer = phrases.where("words > 1")

    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: _part_of(F.col("phrase"), at, size)),
    ))
    inside = longer.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    own = longer.join(inside, ["lang", "phrase"], "left").where("within IS NULL OR within < a").drop("within")

    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"head": _part_of(F.col("phrase"), 1, F.col("k")), "tail": _part_of(F.col("phrase"), F.col("k") + 1, F.col("words") - F.col("k"))})
    heads, tails = (phrases.select("lang", F.col("phrase").alias(part), F.col("a").alias(name)) for part, name in (("head", "l"), ("tail", "r")))
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang")
    score = F.expr("(1000 * CAST(a AS DECIMAL(15, 0)) * CAST(total AS DECIMAL(19, 0))) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    best = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(lowest)
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
