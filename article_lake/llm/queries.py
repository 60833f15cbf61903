"""The operators over a folder of stored tables: ``documents`` (doc_id, text, lang, source) and
``embeddings`` (vec_id, embedding). Texts are digested here, so that results stay small."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from article_lake.llm import language, lines, neighbours, packing, personal_data, phrases, pieces, quality, secrets, simhash, token_store, whitening
from article_lake.llm.encoding import round_trip
from article_lake.llm.tokens import default_path
from article_lake.session import run_folder


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))


def _joined(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(spans: str, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def compressed_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents' ids as grammar-compressed files and read every document back."""
    path = run_folder(spark, "token_store")
    token_store.write_tokens(_documents(spark, sf_dir), path, default_path("word_bpe_49k.json"), end_id=1)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def streamed_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with the streaming transducer and decode it again."""
    coded = _documents(spark, sf_dir).select("doc_id", round_trip(F.col("text"), default_path("word_bpe_49k.json")).alias("r"))
    return coded.select("doc_id", "r.n_tokens", "r.ids_sha256", "r.decoded_sha256")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document, counted and located."""
    found = _documents(spark, sf_dir).select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    names = [rule.name for rule in secrets.BASE_RULES]
    count = [F.size(_of_kinds("found", [name])).cast("long").alias(f"n_{name}") for name in names]
    base = _of_kinds("found", names)
    return found.select("doc_id", *count, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    counted = _documents(spark, sf_dir).select("doc_id", "lang", "source", quality.text_counts(F.col("text")).alias("counts"))
    folder = run_folder(spark, "quality_counts")
    counted.write.parquet(folder)  # small, and read twice: for the limits and for the verdict
    counted = spark.read.parquet(folder)
    judged = quality.judge(counted, quality.adaptive_limits(counted))
    return judged.select(
        "doc_id", *(f"counts.{n}" for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        quality.base_failed(F.col("counts")).alias("base_failed"), "kept",
    )


def shared_lines_dropped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that ten documents or more share."""
    kept = lines.drop_shared_lines(_documents(spark, sf_dir))
    return kept.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of at most 1,024 tokens."""
    pieces = packing.cut_documents(_documents(spark, sf_dir), default_path("byte_bpe_50k.json"), end_id=2, capacity=1024)
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 1024)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    found = simhash.near_duplicate_groups(_documents(spark, sf_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    vectors = spark.read.parquet(os.path.join(sf_dir, "embeddings.parquet"))
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's predicted language. A quarter of the documents, by a hash of the id, is held out
    from learning."""
    docs = _documents(spark, sf_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict_language(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.ambiguous")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document, counted and located."""
    found = personal_data.personal_data(_documents(spark, sf_dir))
    count = [F.size(_of_kinds("base", [k])).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    every = F.concat(*(F.array_sort(F.concat(_of_kinds("base", [k]), _of_kinds("more", [k]))) for k in personal_data.KINDS))
    return found.select("doc_id", *count, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(every).alias("spans"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the 16 strongest components of all, whitened; numbers are taken in steps of 1/64."""
    rows = whitening.finite_vectors(spark.read.parquet(os.path.join(sf_dir, "embeddings.parquet")), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("steps")
    rows = rows.select("vec_id", steps)
    model = whitening.fit_whitening(rows.select("steps"), most=16)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    shares = F.array(*map(F.lit, map(float, model.shares))).cast("array<double>")
    found = rows.select("vec_id", whitening.whiten(F.col("steps"), model).alias("w"))
    listed = found.select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("place", "whitened"))
    return listed.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(model.error).alias("identity_error"),
    )


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each language's 2,000 strongest phrases among those that occur 100 times or more."""
    return phrases.collocations(_documents(spark, sf_dir), least=100, most=2000)


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document in SentencePiece ids and decode them again."""
    path = default_path("piece_bpe_32k.model")
    coded = _documents(spark, sf_dir).select("doc_id", pieces.encode_pieces(F.col("text"), path).alias("ids"))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2(pieces.decode_pieces(F.col("ids"), path), 256).alias("decoded_sha256"),
    )
