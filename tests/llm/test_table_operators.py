"""Near-duplicates, shared lines, packing and neighbours, against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from article_lake.llm import lines, neighbours, packing, simhash
from article_lake.llm.tokens import default_path


def components(codes, distance):
    label = {c: c for c in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            low = min(label[b] for b in codes if (a ^ b).bit_count() <= distance)
            changed |= low != label[a]
            label[a] = low
    return label


@pytest.mark.parametrize("group", [4, 1024])
def test_near_links_join_what_brute_force_joins(spark, monkeypatch, group):
    monkeypatch.setattr(simhash, "GROUP_CODES", group)
    pick = random.Random(2)
    codes = {0}
    for _ in range(12):
        code = pick.getrandbits(64)
        for _ in range(12):
            codes.add(code)
            code ^= sum(1 << b for b in pick.sample(range(64), pick.choice([1, 2, 2, 3])))
    signed = {c - (c >> 63 << 64): c for c in codes}
    edges = simhash.near_links(spark.createDataFrame([(c,) for c in signed], "code long")).collect()
    want, found = components(codes, 2), {c: c for c in codes}
    for _ in codes:
        for a, b in edges:
            found[signed[a]] = found[signed[b]] = min(found[signed[a]], found[signed[b]])
    assert found == want


def test_masks_leave_no_close_pair_out():
    pick = random.Random(3)
    both = np.full((64, 64), 250.0) + np.diag(np.full(64, 250.0))
    for n in (1000, 10**9):
        masks = simhash.probe_masks(n, both * n / 1000, 2)
        for _ in range(500):
            change = sum(1 << b for b in pick.sample(range(64), pick.randint(0, 2)))
            assert any(not change & m for m in masks)


def test_near_duplicate_groups(spark):
    text = " ".join(f"w{i}" for i in range(400))
    data = [(5, text), (3, text.upper()), (9, text), (7, None), (2, ""), (8, "one two"), (8, "one two"), (None, "alone")]
    docs = spark.createDataFrame([(*r, 1) for r in data], "doc_id long, text string, code int")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_groups(docs).collect()}
    assert [got[i][1] for i in (5, 3, 9, 7, 2, 8, None)] == [3, 3, 3, 2, 2, 8, None] and got[7][0] == 0
    assert got[8][0] % 2**64 == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.near_duplicate_groups(docs.where("false")).count() == 0


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines(spark, keep_first):
    pick = random.Random(6)
    pool = ["a", " A ", "b", "", " ", "é", "É", "c", "rare"] + [f"own {i}" for i in range(40)]
    data = [(i, "\n".join(pick.choices(pool, k=pick.randint(0, 9)))) for i in range(80)] + [(80, None), (None, "a\nx")]
    docs = spark.createDataFrame([(*r, 0) for r in data], "doc_id long, text string, keep int").repartition(7)
    holders, first = defaultdict(set), {}
    places = sorted((i is not None, i or 0, at, i, line.strip().translate({c: c + 32 for c in range(65, 91)})) for i, t in data for at, line in enumerate((t or "").split("\n")))
    for _, _, at, i, key in places:
        holders[key].add(i)
        first.setdefault(key, (i, at))
    got = {r["doc_id"]: r["lines"] for r in lines.drop_shared_lines(docs, 6, keep_first).collect()}
    assert len(got) == len(data)
    for i, text in data:
        all_lines = (text or "").split("\n")
        keys = [line.strip().translate({c: c + 32 for c in range(65, 91)}) for line in all_lines]
        kept = [x for at, (x, k) in enumerate(zip(all_lines, keys)) if not k or len(holders[k]) < 6 or keep_first and first[k] == (i, at)]
        assert tuple(got[i]) == ("\n".join(kept), len(all_lines), len(all_lines) - len(kept))
    assert lines.drop_shared_lines(docs.where("false")).count() == 0


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_of_rows_without_an_id(spark, keep_first):
    data = [(None, "shared\nagain\nshared")] * 7 + [(1, "own"), (1, "other"), (None, "single"), (2, "shared")]
    docs = spark.createDataFrame([(*r, "x") for r in data], "doc_id long, text string, lines string").repartition(5)
    got = sorted((r["doc_id"] or 0, r["text"], r["lines"]) for r in lines.shorten_texts(docs, 7, keep_first).collect())
    copies = "shared\nagain" if keep_first else ""
    assert got == sorted([(0, copies, "x")] * 7 + [(1, "own", "x"), (1, "other", "x"), (0, "single", "x"), (2, "", "x")])


def test_pipeline_stages_with_odd_rows(spark, tables):
    text = " ".join(f"word{i}" for i in range(60))
    odd = [(1, text), (1, text), (None, text + " end"), (None, None), (2, ""), (3, "long " * 40_000), (4, "\n".join(f"line {i} of four" for i in range(40)))]
    docs = spark.createDataFrame([(i, t, None, "s", 1, 2, 3) for i, t in odd], "doc_id long, text string, lang string, source string, lines int, key int, row int")
    for table, left in ((docs, {1, 4}), (docs.where("false"), set())):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, table, tables).checkpoint()
            assert after.columns == docs.columns
            table = after
        assert {r["doc_id"] for r in table.collect()} - {None} == left
        assert {r["doc_id"] for r in corpus_pipeline.STAGES[-1][1](spark, table, tables).collect()} - {None} == left


def test_bound_is_never_above_a_packing():
    pick = np.random.default_rng(1)
    for n in (0, 1, 7, 300):
        sizes = pick.integers(1, 101, n)
        bins, offsets, free = packing.best_fit(sizes, 100)
        assert packing.fewest_bins(sizes, 100) <= len(free) == len(set(bins.tolist()))
        assert (np.bincount(bins, sizes, len(free)) == 100 - free).all() and (offsets + sizes <= 100).all()
    assert packing.fewest_bins(np.array([51] * 6), 100) == 6 and packing.fewest_bins(np.array([34] * 9), 100) == 5


def test_packed_pieces_cover_every_document(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 40)
    texts = [None, "", "word " * 500] + [f"text {i} " * (i % 37) for i in range(200)]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    pieces = packing.cut_documents(docs, default_path("byte_bpe_50k.json"), end_id=2, capacity=64).cache()
    packed = packing.pack_pieces(pieces, 64).collect()
    assert len(packed) == pieces.count()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        by_doc[r["doc_id"]].append((r["piece"], r["start"], r["length"], bytes(r["ids"])))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc in by_doc.values():
        doc.sort()
        assert [p[1] for p in doc] == [0, *np.cumsum([p[2] for p in doc])[:-1].tolist()]
        assert all(p[2] == 64 for p in doc[1:]) and doc[-1][3][-4:] == b"\2\0\0\0"
    for places in by_sequence.values():
        places.sort()
        assert [p[0] for p in places] == [0, *np.cumsum([p[1] for p in places])[:-1].tolist()] and sum(places[-1]) <= 64
    assert len(by_doc) == len(texts) and len(by_sequence) <= 1.05 * packing.fewest_bins(np.array([r["length"] for r in packed]), 64) + 1
    assert packing.pack_pieces(pieces.where("false"), 64).count() == 0


def test_neighbours_against_brute_force(spark):
    pick = np.random.default_rng(2)
    vectors = [v.tolist() for v in pick.normal(size=(300, 8))] + [[1.0] * 8] * 40
    bad = [None, [0.0] * 8, [None] * 8, [float("nan")] * 8, [1.0]]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors + bad)], "vec_id long, embedding array<float>, score int")
    got = defaultdict(list)
    for r in neighbours.nearest(table, table.where("vec_id % 10 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    right = 0
    for q in range(0, len(vectors), 10):
        close = np.round(unit @ unit[q], 12)
        close[q] = -2
        right += len(set(got[q]) & set(np.lexsort((np.arange(len(close)), -close))[:5].tolist()))
    assert set(got) == set(range(0, len(vectors), 10)) and right >= 0.9 * 5 * len(got)
    assert neighbours.nearest(table.where("vec_id = 0"), table, 5).count() == 0
    assert neighbours.nearest(table.where("false"), table, 5).count() == 0


def test_a_small_graph_takes_few_tasks_whatever_the_session_shuffles_into(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "STRETCH", 64)  # far fewer than the nodes, so the descent has to find the rest
    unit = np.random.default_rng(5).normal(size=(3000, 8))
    codes = np.round(unit / np.abs(unit).max(axis=1, keepdims=True) * 127).astype(np.int8)
    nodes = spark.createDataFrame([(i, bytearray(c.tobytes())) for i, c in enumerate(codes)], "node long, code binary")
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        neighbours.checkpoint_root(spark)
        graph = neighbours.neighbour_graph(nodes)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert graph.rdd.getNumPartitions() == 2
    unit = codes / np.linalg.norm(codes.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T
    np.fill_diagonal(close, -2)
    best = np.argsort(-close, axis=1)[:, :5]
    near = {r["node"]: {e["node"] for e in r["near"]} for r in graph.collect()}
    assert sum(len(near[i] & set(row.tolist())) for i, row in enumerate(best)) >= 0.95 * best.size


def test_members_of_a_group_learn_of_all_better_neighbours():
    codes = np.random.default_rng(4).integers(1, 127, (12, 8)).astype(np.int8)
    members = [{"node": i, "code": c.tobytes(), "least": -1.5, "fresh": True} for i, c in enumerate(codes)]
    kind = pa.list_(pa.struct([("node", pa.int64()), ("code", pa.binary()), ("least", pa.float32()), ("fresh", pa.bool_())]))
    batch = pa.RecordBatch.from_arrays([pa.array([members], kind)], ["members"])
    news = {r["node"]: {e["node"] for e in r["near"]} for out in neighbours._compare_members(iter([batch])) for r in out.to_pylist()}
    assert news == {i: set(range(12)) - {i} for i in range(12)}


def test_pipeline_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables).checkpoint()
        assert after.columns == docs.columns and 0 < after.count() <= docs.count()
        docs = after
    placed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert placed.select("doc_id").distinct().count() == docs.count()
    assert placed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
    assert placed.where("octet_length(ids) = 4 * length").count() == placed.count()


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    def text(name):
        return " ".join(f"{name}{i}" for i in range(200))

    data = [(1, "a"), (None, "a"), (None, "b"), (2, "c"), (2, "d"), (3, "d"), (4, "c"), (5, "e"), (5, "e"), (None, "f"), (None, "f"), (6, "a")]
    docs = spark.createDataFrame([(i, text(name), name) for i, name in data], "doc_id long, text string, key string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["key"], r["doc_id"]) for r in kept.collect()) == [("a", 1), ("b", None), ("c", 2), ("d", 2), ("e", 5), ("f", None)]
