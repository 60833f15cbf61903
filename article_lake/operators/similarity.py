"""Near-duplicate detection by MinHash with banding (locality-sensitive hashing).

Rows with identical shingle sets collapse onto one representative first, so a story copied
many times is hashed once. Candidate pairs share at least one band; every candidate's Jaccard
index is then computed exactly, so no pair below the threshold is reported. With ``bands`` of
``rows_per_band`` hashes, a pair of similarity ``s`` becomes a candidate with probability
``1 - (1 - s**r)**b``: above 99.9% at s = 0.8 for the defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from article_lake.session import checkpoint_root

from article_lake.functions.text import letter_runs, shingles


def shingle_sets(articles: DataFrame, width: int = 3) -> DataFrame:
    """``(id, shingles)`` from the description's tokens; rows with too few tokens are skipped."""
    rows = articles.select("id", shingles(letter_runs(F.lower(F.col("description"))), width).alias("shingles"))
    return rows.where(F.size("shingles") > 0).withColumn("shingles", F.array_sort("shingles"))


def minhash_bands(sets: DataFrame, bands: int = 20, rows_per_band: int = 5) -> DataFrame:
    """``(set_key, band, bucket)``: one bucket hash per band of the MinHash signature.

    Shingles are exploded once; each of the ``bands * rows_per_band`` hash functions is a
    seeded 64-bit hash, and the signature is a plain ``min`` aggregate per set, partially
    aggregated before the shuffle.
    """
    n = bands * rows_per_band
    exploded = sets.select("set_key", F.explode("shingles").alias("_s")).select("set_key", F.xxhash64("_s").alias("_h"))
    hashed = exploded.select("set_key", *[F.xxhash64("_h", F.lit(i)).alias(f"_m{i}") for i in range(n)])
    sig = hashed.groupBy("set_key").agg(*[F.min(f"_m{i}").alias(f"_m{i}") for i in range(n)])
    buckets = F.array(
        *[
            F.struct(
                F.lit(b).alias("band"),
                F.xxhash64(*[F.col(f"_m{i}") for i in range(b * rows_per_band, (b + 1) * rows_per_band)]).alias("bucket"),
            )
            for b in range(bands)
        ]
    )
    return sig.select("set_key", F.explode(buckets).alias("_b")).select("set_key", "_b.band", "_b.bucket")


def near_duplicates(articles: DataFrame, threshold: float = 0.8, bands: int = 20, rows_per_band: int = 5) -> DataFrame:
    """Pairs ``id_a < id_b`` whose description shingle sets have Jaccard index >= ``threshold``."""
    # Tokenising and shingling run once; the sets feed several branches below.
    checkpoint_root(articles.sparkSession)
    rows = shingle_sets(articles).checkpoint(eager=True)
    # Exact sets: one representative, the smallest id, per distinct sorted shingle list.
    sets = rows.groupBy("shingles").agg(F.min("id").alias("set_key"))
    members = rows.join(sets, "shingles").select("id", "set_key")
    buckets = minhash_bands(sets)
    cand = (
        buckets.alias("x")
        .join(buckets.alias("y"), ["band", "bucket"])
        .where(F.col("x.set_key") < F.col("y.set_key"))
        .select(F.col("x.set_key").alias("s1"), F.col("y.set_key").alias("s2"))
        .distinct()
    )
    sh = sets.select(F.col("set_key"), "shingles")
    scored = (
        cand.join(sh.select(F.col("set_key").alias("s1"), F.col("shingles").alias("h1")), "s1")
        .join(sh.select(F.col("set_key").alias("s2"), F.col("shingles").alias("h2")), "s2")
        .select(
            "s1", "s2",
            (F.size(F.array_intersect("h1", "h2")) / F.size(F.array_union("h1", "h2"))).alias("similarity"),
        )
        .where(F.col("similarity") >= threshold)
    )
    same = members.alias("p").join(members.alias("q"), "set_key").where(F.col("p.id") < F.col("q.id")).select(
        F.col("p.id").alias("id_a"), F.col("q.id").alias("id_b"), F.lit(1.0).alias("similarity")
    )
    m1 = members.select(F.col("id").alias("i1"), F.col("set_key").alias("s1"))
    m2 = members.select(F.col("id").alias("i2"), F.col("set_key").alias("s2"))
    across = scored.join(m1, "s1").join(m2, "s2").select(
        F.least("i1", "i2").alias("id_a"), F.greatest("i1", "i2").alias("id_b"), "similarity"
    )
    return same.unionByName(across).select("id_a", "id_b", F.col("similarity").cast("double"))
