"""Enrichers: entities, sentiment, topics, keywords and readability, all with built-in functions.

Names and readability come from the row alone. Sentiment, topics and keywords look terms up in tables of any
size: an article's terms are counted once, joined with all tables that are asked for, and brought back to the
article together. Sentiment or topics on their own, with a table of limited size, need no shuffle: the terms
become hash-set tests in the row's projection.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from article_lake.functions.text import article_tokens, trim_ws
from article_lake.policy import Enrichment, utc

#: A name: two to four capitalised words joined by single spaces. A capitalisation rule, not a
#: trained recogniser; no word boundary is needed before the first letter.
ENTITY_PATTERN = r"\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+){1,3}"

#: Vowel runs, counted as syllables by the readability score, in lower-cased text.
VOWEL_RUN = "[aeiouyàâäáéèêëíîïóôöúùûü]+"

#: Sentence ends for the readability score.
SENTENCE_END = "[.!?]+"

#: Largest resource compiled into the projection, and most distinct labels (weights or topics) in it.
MAX_INLINE_TERMS, MAX_INLINE_LABELS = 50_000, 64


def _empty() -> Column:
    """An empty list of strings."""
    return F.array().cast("array<string>")


def tokens_col() -> Column:
    """The article's tokens: letter runs of lower-cased title and description."""
    return article_tokens("title", "description")


# Entities ---------------------------------------------------------------------------------


def entities_col(description: str = "description") -> Column:
    """Distinct names in ``description``, sorted by code point; empty for null."""
    found = F.regexp_extract_all(F.col(description), F.lit(ENTITY_PATTERN), 0)
    return F.coalesce(F.array_sort(F.array_distinct(found)), _empty())


def extract_entities(articles: DataFrame) -> DataFrame:
    """Add ``entities``."""
    return articles.withColumn("entities", entities_col())


# Readability ------------------------------------------------------------------------------


def readability_col(description: str = "description") -> Column:
    """Flesch reading ease of ``description``, rounded to 4 places; null without letters.

    ``206.835 - 1.015 * W / S - 84.6 * Y / W`` with W letter runs, S sentence-end runs (at
    least 1) and Y vowel runs (at least W). The constants are calibrated for English.
    """
    text = F.col(description)
    w = F.regexp_count(text, F.lit(r"\p{L}+"))
    s = F.greatest(F.regexp_count(text, F.lit(SENTENCE_END)), F.lit(1))
    y = F.greatest(F.regexp_count(F.lower(text), F.lit(VOWEL_RUN)), w)
    score = F.lit(206.835) - F.lit(1.015) * w / s - F.lit(84.6) * y / w
    return F.when(text.isNotNull() & (w > 0), F.round(score, 4)).cast("double")


def score_readability(articles: DataFrame) -> DataFrame:
    """Add ``readability_score``."""
    return articles.withColumn("readability_score", readability_col())


# Resources --------------------------------------------------------------------------------


def clean_lexicon(lexicon: DataFrame) -> DataFrame:
    """Lexicon terms trimmed and lower-cased, one weight per term."""
    rows = lexicon.select(F.lower(trim_ws("term")).alias("term"), F.col("weight").cast("bigint").alias("weight"))
    return rows.groupBy("term").agg(F.max("weight").alias("weight"))


def clean_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """Taxonomy pairs with trimmed, lower-cased terms; a repeated pair counts once."""
    return taxonomy.select("topic", F.lower(trim_ws("term")).alias("term")).distinct()


def _inline_groups(resource: DataFrame, label: str) -> dict | None:
    """``{label: [terms]}`` when the resource is small enough to compile, else ``None``.

    The size is checked on the cluster before anything is collected.
    """
    sizes = resource.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(label).alias("labels")).first()
    if sizes["n"] > MAX_INLINE_TERMS or sizes["labels"] > MAX_INLINE_LABELS:
        return None
    groups: dict = defaultdict(list)
    for row in resource.collect():
        groups[row[label]].append(row["term"])
    return dict(groups)


def _hits(tokens: Column, terms: Sequence[str]) -> Column:
    """How many tokens are among ``terms``; the list becomes a hash-set test."""
    return F.size(F.filter(tokens, lambda t: t.isin(*terms))).cast("bigint")


def _label(score: Column) -> Column:
    """The sentiment of a score, which is null without any token."""
    return F.when(score > 0, F.lit("positive")).when(score < 0, F.lit("negative")).when(score == 0, F.lit("neutral"))


# Terms ------------------------------------------------------------------------------------


def term_counts(articles: DataFrame, key: Sequence[str]) -> DataFrame:
    """``(key, term, tf)``: how often each token occurs in each article."""
    exploded = articles.select(*key, F.explode(tokens_col()).alias("term"))
    return exploded.groupBy(*key, "term").agg(F.count(F.lit(1)).alias("tf"))


def _rank_topics(hits: Column, k: int) -> Column:
    """From an array of ``(topic, tf)`` structs, the ``k`` topics with most hits, then by name."""

    def total(topic: Column) -> Column:
        own = F.filter(hits, lambda h: h["topic"] == topic)
        return F.aggregate(own, F.lit(0).cast("bigint"), lambda sum_, h: sum_ + h["tf"])

    ordered = F.array_sort(F.transform(F.array_distinct(hits["topic"]), lambda t: F.struct((-total(t)).alias("neg"), t.alias("topic"))))
    return F.slice(ordered, 1, k)["topic"]


def add_term_features(
    articles: DataFrame,
    key: Sequence[str],
    lexicon: DataFrame | None = None,
    taxonomy: DataFrame | None = None,
    n_topics: int = 3,
    n_keywords: int = 0,
    doc_freq: DataFrame | None = None,
    min_letters: int = 4,
) -> DataFrame:
    """Add what the terms of each article give: ``score`` and ``sentiment`` with a ``lexicon``, ``topics`` with a
    ``taxonomy``, and ``keywords`` if ``n_keywords`` are wanted. ``key`` must identify a row.

    Keywords are the terms of ``min_letters`` or more letters with the best ``round(tf * ln((N + 1) / (df + 1)), 6)``,
    ties by term. ``df`` and ``N`` come from ``doc_freq(term, docs, corpus_docs)``, where absent terms count as 0, or
    without it from ``articles`` themselves.
    """
    counts = term_counts(articles, key)
    rows, found, columns = counts, [], {}
    if lexicon is not None:
        rows = rows.join(clean_lexicon(lexicon), "term", "left")
        found.append(F.coalesce(F.sum(F.col("tf") * F.col("weight")), F.lit(0)).alias("_score"))
        columns |= {"score": F.col("_score"), "sentiment": _label(F.col("_score"))}
    if taxonomy is not None:
        rows = rows.join(clean_taxonomy(taxonomy).groupBy("term").agg(F.collect_list("topic").alias("_topics")), "term", "left")
        hits = F.transform("_topics", lambda t: F.struct(t.alias("topic"), F.col("tf").alias("tf")))
        found.append(F.flatten(F.collect_list(hits)).alias("_hits"))
        columns["topics"] = F.coalesce(_rank_topics(F.col("_hits"), n_topics), _empty())
    if n_keywords:
        if doc_freq is None:
            freq = counts.groupBy("term").agg(F.count(F.lit(1)).alias("docs"))
            n_docs = articles.select(F.count(F.lit(1))).scalar()
        else:
            freq = doc_freq.select("term", F.col("docs").cast("bigint").alias("docs"))
            n_docs = doc_freq.select(F.max("corpus_docs")).scalar()
        rows = rows.join(freq, "term", "left").withColumn("_n", n_docs)
        weight = F.round(F.col("tf") * F.log((F.col("_n") + 1) / (F.coalesce("docs", F.lit(0)) + 1)), 6)
        words = F.collect_list(F.when(F.length("term") >= min_letters, F.struct((-weight).alias("neg"), "term")))
        found.append(F.slice(F.array_sort(words), 1, n_keywords)["term"].alias("_words"))
        columns["keywords"] = F.coalesce(F.col("_words"), _empty())
    if not found:
        return articles
    joined = articles.join(rows.groupBy(*key).agg(*found), list(key), "left")
    return joined.select(*articles.columns, *(value.alias(name) for name, value in columns.items()))


def score_sentiment(articles: DataFrame, lexicon: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``score`` (sum of lexicon weights over the tokens) and ``sentiment``; both are null without tokens."""
    groups = _inline_groups(clean_lexicon(lexicon), "weight")
    if groups is None:
        return add_term_features(articles, key, lexicon=lexicon)
    rows = articles.withColumn("_tokens", tokens_col())
    score = sum((F.lit(int(w)) * _hits(F.col("_tokens"), terms) for w, terms in groups.items() if w), F.lit(0).cast("bigint"))
    scored = rows.withColumn("score", F.when(F.size("_tokens") > 0, score))
    return scored.withColumn("sentiment", _label(F.col("score"))).drop("_tokens")


def assign_topics(articles: DataFrame, taxonomy: DataFrame, key: Sequence[str], k: int = 3) -> DataFrame:
    """Add ``topics``: up to ``k`` taxonomy topics with token hits, most hits first."""
    groups = _inline_groups(clean_taxonomy(taxonomy), "topic")
    if groups is None:
        return add_term_features(articles, key, taxonomy=taxonomy, n_topics=k)
    rows = articles.withColumn("_tokens", tokens_col())
    hits = [F.struct(F.lit(topic).alias("topic"), _hits(F.col("_tokens"), terms).alias("tf")) for topic, terms in groups.items()]
    found = F.filter(F.array(*hits), lambda h: h["tf"] > 0) if hits else F.array().cast("array<struct<topic:string,tf:bigint>>")
    return rows.withColumn("topics", _rank_topics(found, k)).drop("_tokens")


def extract_keywords(articles: DataFrame, key: Sequence[str], k: int = 5, doc_freq: DataFrame | None = None) -> DataFrame:
    """Add ``keywords``: each row's ``k`` most distinctive terms by smoothed TF-IDF. A stream passes a fixed
    ``doc_freq``, so results do not depend on how the rows are batched."""
    return add_term_features(articles, key, n_keywords=k, doc_freq=doc_freq)


def emerging_terms(articles: DataFrame, since: dt.datetime, until: dt.datetime, n: int = 20, min_letters: int = 4) -> DataFrame:
    """The ``n`` terms that articles published in ``[since, until)`` use more than earlier ones do, by the
    log-likelihood ratio of the two shares: ``rank``, ``term``, ``recent``, ``earlier`` (articles with the term)
    and ``score``, rounded to 6 places. Without articles on both sides there is nothing to compare.
    """
    start, end = (F.lit(utc(t)).cast("timestamp") for t in (since, until))
    rows = articles.where(F.col("published") < end).withColumn("_recent", F.col("published") >= start)
    recents, earliers = rows.agg(F.count_if("_recent"), F.count_if(~F.col("_recent"))).first()
    terms = F.array_distinct(F.filter(tokens_col(), lambda t: F.length(t) >= min_letters))
    counts = rows.select("_recent", F.explode(terms).alias("term")).groupBy("term").agg(
        F.count_if("_recent").alias("recent"), F.count_if(~F.col("_recent")).alias("earlier")
    )
    a, b, r, e = F.col("recent"), F.col("earlier"), F.lit(recents), F.lit(earliers)
    share = (a + b) / F.lit(recents + earliers)
    surplus = a * F.log(a / (r * share)) + F.when(b > 0, b * F.log(b / (e * share))).otherwise(0.0)
    scored = counts.where((a * e > b * r) & (r > 0) & (e > 0)).withColumn("score", F.round(2 * surplus, 6))
    order = [F.desc("score"), F.asc("term")]
    top = scored.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "term", "recent", "earlier", "score")


# All together -----------------------------------------------------------------------------


def enrich(
    articles: DataFrame,
    lexicon: DataFrame,
    taxonomy: DataFrame,
    key: Sequence[str],
    flags: Enrichment = Enrichment(),
    doc_freq: DataFrame | None = None,
) -> DataFrame:
    """Add ``entities, sentiment, topics, keywords, readability_score`` as ``flags`` switch them.

    The output schema is the same whatever is switched off; a disabled enricher gives an
    empty list or null. The row count is kept.
    """
    on = flags.enabled
    out = add_term_features(
        articles,
        key,
        lexicon if on and flags.sentiment else None,
        taxonomy if on and flags.topics else None,
        flags.topics_per_article,
        flags.keywords_per_article if on and flags.keywords else 0,
        doc_freq,
    )
    own = {
        "entities": entities_col() if on and flags.entities else _empty(),
        "sentiment": F.col("sentiment") if on and flags.sentiment else F.lit(None).cast("string"),
        "topics": F.col("topics") if on and flags.topics else _empty(),
        "keywords": F.col("keywords") if on and flags.keywords else _empty(),
        "readability_score": readability_col() if on else F.lit(None).cast("double"),
    }
    return out.select(*articles.columns, *(value.alias(name) for name, value in own.items()))
