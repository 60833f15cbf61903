"""Quality rules whose limits follow each language and source."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from article_lake.session import run_folder

#: Shorter texts fail, and so do those with more than this percentage of words in repeated passages.
MIN_WORDS = 20
MAX_REPEATED = 30
#: Words of a passage that counts as repeated.
PASSAGE = 8
#: A source of a language with fewer judged documents takes the limits of the whole language, and a language
#: with fewer those of all documents.
MIN_DOCS = 200
#: A measure fails beyond the upper quartile by this many times the quartiles' distance ...
SPREAD = 3.0
#: ... or by this much, whichever is more.
MARGINS = {"symbols_per_word": 0.1, "word_length": 4.0, "repeated_lines": 0.3}

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _repeated_words(words: list[bytes]) -> int:
    """Words inside a passage that occurs twice or more. Passages are compared by 64-bit hashes."""
    if len(words) <= PASSAGE:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    last = len(words) - PASSAGE + 1
    passage = np.zeros(last, np.uint64)
    for i in range(PASSAGE):
        passage = passage * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + last]
    order = np.argsort(passage, kind="stable")
    same = passage[order[1:]] == passage[order[:-1]]
    if not same.any():
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    at = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    change[at] += 1
    change[at + PASSAGE] -= 1
    return int((np.cumsum(change) > 0).sum())


def text_counts(text: Column) -> Column:
    """Counts of each whole text, as one struct; words are separated by ASCII white space, and a null
    text has no word and no line. ``n_dup_lines``: lines with a word that equal an earlier line."""
    kind = pa.struct([(name, pa.int64()) for name in _COUNTS])

    @F.arrow_udf(", ".join(f"{name} long" for name in _COUNTS))
    def count(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            text = value.as_py() or ""
            data = text.encode()
            words = data.split()
            lines = [line for line in data.split(b"\n") if line.strip()]
            rows.append((
                len(words), len(text) - sum(map(text.count, " \t\n\r\v\f")), sum(map(text.count, "#*$%&|<>")),
                len(lines) - len(set(lines)), _repeated_words(words), len(lines),
            ))
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * len(_COUNTS), fields=list(kind))

    return count.asNondeterministic()(text)  # or filters on the counts would count again


def base_failed(counts: Column) -> Column:
    """Too short, or too much of it repeated."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED * counts["n_words"])


def _measures(counts: Column) -> dict[str, Column]:
    return {
        "symbols_per_word": counts["n_symbols"] / counts["n_words"],
        "word_length": counts["word_chars"] / counts["n_words"],
        "repeated_lines": counts["n_dup_lines"] / counts["n_lines"],
    }


def adaptive_limits(counted: DataFrame) -> DataFrame:
    """The highest accepted value of each measure per ``lang`` and ``source``, from ``counts``.

    Every task sums its rows up in quantile sketches, which are merged per language and source, per language,
    and over all. Each source takes the narrowest of these with enough documents; that over all always counts.
    Documents that fail the base rules have no say. Null languages and sources are groups of their own. The
    result is stored, so later steps agree on it.
    """
    judged = counted.where(~base_failed(F.col("counts")))
    sketches = judged.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(name) for name, m in _measures(F.col("counts")).items())
    )
    none = F.lit(None).cast("string")
    pools = [(F.col("lang"), F.col("source")), (F.col("lang"), none), (none, none)]
    pool = F.explode(F.array(*(F.struct(F.lit(i).alias("width"), a.alias("lang"), b.alias("source")) for i, (a, b) in enumerate(pools))))
    members = sketches.withColumn("pool", pool)
    merged = members.groupBy("pool").agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in MARGINS))
    limits = []
    for name, margin in MARGINS.items():
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        limits.append((high + F.greatest(SPREAD * (high - low), F.lit(margin))).alias(name))
    merged = merged.where((F.col("n") >= MIN_DOCS) | (F.col("pool.width") == len(pools) - 1)).select("pool", F.struct(*limits).alias("limits"))
    found = members.select("lang", "source", "pool").join(merged, "pool").groupBy("lang", "source").agg(F.min_by("limits", "pool.width").alias("limits"))
    folder = run_folder(counted.sparkSession, "quality_limits")
    found.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "limits").write.parquet(folder)
    return counted.sparkSession.read.parquet(folder)


def judge(counted: DataFrame, limits: DataFrame) -> DataFrame:
    """``counted`` with ``kept``: it passes the base rules and every limit of its language and source."""
    joined = counted.join(
        limits, counted["lang"].eqNullSafe(limits["of_lang"]) & counted["source"].eqNullSafe(limits["of_source"]), "left"
    )
    kept = ~base_failed(F.col("counts"))
    for name, value in _measures(F.col("counts")).items():
        kept = kept & F.coalesce(value <= F.col("limits")[name], F.lit(True))
    return joined.withColumn("kept", kept).drop("of_lang", "of_source", "limits")


def filter_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns."""
    row = F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row")
    counted = docs.select(row, "lang", "source", text_counts(F.col("text")).alias("counts"))
    folder = run_folder(docs.sparkSession, "counted_documents")
    counted.where(~base_failed(F.col("counts"))).write.parquet(folder)  # read for the limits and for the verdict
    counted = docs.sparkSession.read.parquet(folder)
    return judge(counted, adaptive_limits(counted.drop("row"))).where("kept").select("row.*")
