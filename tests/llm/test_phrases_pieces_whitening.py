"""Collocations and whitening against brute force, piece encoding against its library."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from article_lake.llm import phrases, pieces, whitening
from article_lake.llm.tokens import default_path

MODEL = default_path("piece_bpe_32k.model")


def plain_collocations(docs, least, most):
    """The same by counting every phrase of every document."""
    found, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                found[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        often = {p: a for p, a in counts.items() if a >= least}
        rows = []
        for p, a in often.items():
            inside = any(b >= a and len(q) > len(p) and p in {q[i : i + len(p)] for i in range(len(q))} for q, b in often.items())
            if len(p) > 1 and not inside:
                cuts = [(1000 * a * total[lang] // (often[p[:k]] * often[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(p).encode(), often[p[:k]], often[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def phrase_rows(spark, seed):
    pick = random.Random(seed)
    words = ["new", "York", "times", "é", "a", "b", "c", "New york TIMES", "a b c a b", ".", "\t", "  ", "\n", "\x1c", "d!e"]
    texts = [(pick.choice(["en", "fr", None, "und"]), " ".join(pick.choices(words, k=pick.randint(0, 60)))) for _ in range(120)]
    texts += [("en", None), (None, ""), ("en", "only once " * 3), ("xx", "rare rare " * 400)] + [("en", "Same text again and again")] * 30
    return texts, spark.createDataFrame([(*t, 1, "x") for t in texts], "lang string, text string, n int, phrase string").repartition(5)


@pytest.mark.parametrize("sample", [0.5, 1e-9])
def test_collocations_equal_a_full_count(spark, monkeypatch, sample):
    # A sample that proposes nothing leaves everything to the passes that follow.
    monkeypatch.setattr(phrases, "SAMPLE", sample)
    texts, docs = phrase_rows(spark, 1)
    for most in (5, 10_000):
        assert sorted(tuple(r) for r in phrases.collocations(docs, least=12, most=most).collect()) == plain_collocations(texts, 12, most)
    assert phrases.collocations(docs.where("false"), least=12, most=5).count() == 0


def test_pieces_equal_the_library(spark):
    library, pick = SentencePieceProcessor(model_file=MODEL), random.Random(2)
    names = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)]
    texts = [None, "", " ", "  two  blanks ", "same", "same", "▁", "<s> <0x41> \x00 �", "theing" * 5000, " " * 300]
    texts += ["".join(pick.choices(names, k=pick.randint(1, 8))) for _ in range(2000)]
    texts += ["".join(pick.choices("theinga oursé\n\t😀ﬁ½12", k=pick.randint(1, 30))) for _ in range(2000)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    coded = rows.select("doc_id", pieces.encode_pieces(F.col("text"), MODEL).alias("found"))
    got = coded.select("found", pieces.decode_pieces(F.col("found"), MODEL)).orderBy("doc_id").collect()
    want = library.encode([t or "" for t in texts])
    assert [r[0] for r in got] == want and [r[1] for r in got] == library.decode(want)


def test_any_ids_decode_as_in_the_library():
    model, pick = pieces.piece_model(MODEL), random.Random(3)
    for _ in range(3000):
        ids = [pick.choice([pick.randint(0, 31999), pick.randint(0, 258), 28705, 259]) for _ in range(pick.randint(0, 6))]
        assert model.decode(ids) == model.library.decode(ids)


def test_whitening_equals_a_decomposed_covariance(spark):
    rng = np.random.default_rng(4)
    data = np.floor(rng.normal(size=(300, 6)) * [900, 300, 90, 30, 9, 0] + 1_000_000).astype(int)
    rows = spark.createDataFrame([(v,) for v in [*data.tolist(), *data[:50].tolist(), *[data[0].tolist()] * 100]], "v array<long>").repartition(4)
    model = whitening.fit_whitening(rows, most=6)
    x = np.unique(data, axis=0)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    assert model.count == len(x) and len(model.variances) == 5  # one dimension never varies
    assert np.allclose(model.variances, values[:0:-1], rtol=1e-9) and model.error < 1e-9
    assert np.allclose(model.shares, values[:0:-1] / values.sum(), rtol=1e-9)
    got = np.array([r[0] for r in rows.limit(40).select(whitening.whiten(F.col("v"), model)["whitened"]).collect()])
    first = np.array([r[0] for r in rows.limit(40).collect()]) - x.mean(axis=0)
    want = first @ vectors[:, :0:-1] / np.sqrt(values[:0:-1])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    deviation = rows.limit(40).select(whitening.whiten(F.col("v"), model)["deviation"]).collect()
    exact = [sum((len(x) * a - int(s)) ** 2 for a, s in zip(r[0], x.sum(axis=0))) for r in rows.limit(40).collect()]
    assert [r[0] for r in deviation] == exact


def test_whitening_of_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 2.0], [3.0, 2.5], None, [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0], [], [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, size string")
    fine = whitening.finite_vectors(rows, "embedding")
    assert sorted(r["vec_id"] for r in fine.collect()) == [0, 1, 8] and fine.columns == rows.columns
    whole = fine.select(F.transform("embedding", lambda c: F.floor(c * 64)).alias("v"))
    model = whitening.fit_whitening(whole, most=16)
    assert model.count == 2 and len(model.variances) == 1
    same = whitening.fit_whitening(whole.limit(0), most=16), whitening.fit_whitening(spark.createDataFrame([([5, 5],)] * 3, "v array<long>"), most=2)
    assert same[0] is None and same[1].count == 1 and len(same[1].variances) == 0
    wide = spark.createDataFrame([([0, 0],), ([4_000_000_000, 0],)], "v array<long>")
    model = whitening.fit_whitening(wide, most=2)
    assert [r[0] for r in wide.select(whitening.whiten(F.col("v"), model)["deviation"]).collect()] == [None, None]
