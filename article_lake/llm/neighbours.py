"""Approximate nearest neighbours by cosine, over a neighbour graph built with NN-descent.

The graph starts from neighbours along random projections. Then a neighbour's neighbours are compared
with each other, again and again, until few lists improve. Queries walk the graph greedily from their
own place. Equal vectors are one node, so a vector that many rows share is compared once. Graph and search
compare vectors rounded to one byte a number; what they find is scored on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from article_lake.session import checkpoint_root

#: Neighbours that each node keeps, and that a search keeps in view.
DEGREE = 20
BEAM = 256
#: Random projections for the first lists, and nodes compared along each.
PROJECTIONS = 8
STRETCH = 2048
#: Descent and search end when a round replaces less than this share of all entries in the lists.
LEAST_CHANGE = 0.02
#: Lists that one task works on at least, however many partitions the session's shuffles have.
LISTS_PER_TASK = 2000

#: Groups unpacked together.
GROUPS_AT_ONCE = 1000

_NEAR = "array<struct<node: long, score: float, fresh: boolean>>"


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without vectors that have no direction and those whose length
    isn't the most common one."""
    value = F.col("embedding").cast("array<double>")
    fine = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), value.alias("embedding")).where(F.coalesce(fine, F.lit(False)))
    size = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("embedding") == (size["size"] if size else 0))


def _unit(rows: pa.Array) -> np.ndarray:
    """The vectors of a list column in rows of length one."""
    matrix = rows.flatten().to_numpy().reshape(len(rows), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # squares of tiny or huge numbers stay in range
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rounded(embedding: Column) -> Column:
    """Each vector with its largest number scaled to 127, one byte a number."""

    @F.arrow_udf("binary")
    def scale(rows: pa.Array) -> pa.Array:
        unit = _unit(rows)
        return pa.array(map(bytes, np.round(unit / np.abs(unit).max(axis=1, keepdims=True) * 127).astype(np.int8)), pa.binary())

    return scale(embedding)


def _matrix(rounded: pa.Array) -> np.ndarray:
    matrix = np.frombuffer(b"".join(rounded.to_pylist()), np.int8).reshape(len(rounded), -1).astype(np.float32)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _top(owner: np.ndarray, node: np.ndarray, score: np.ndarray, fresh: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """Each owner's best ``most`` nodes, best first. A node given twice counts once, as known if one entry is."""
    order = np.lexsort((fresh, node, owner))
    once = np.ones(len(order), bool)
    once[1:] = (np.diff(owner[order]) != 0) | (np.diff(node[order]) != 0)
    order = order[once]
    order = order[np.lexsort((node[order], -score[order], owner[order]))]
    owners = owner[order]
    order = order[np.arange(len(order)) - np.searchsorted(owners, owners) < most]
    return owner[order], node[order], score[order], fresh[order]


def _entries(owner: np.ndarray, count: int, node: np.ndarray, score: np.ndarray, fresh: np.ndarray) -> pa.Array:
    """The lists of ``count`` owners, numbered from 0; entries come sorted by owner."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=count))]).astype(np.int32)
    values = pa.StructArray.from_arrays([pa.array(node, pa.int64()), pa.array(score, pa.float32()), pa.array(fresh, pa.bool_())], ["node", "score", "fresh"])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def _news(ids: np.ndarray, found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """A row for each of ``ids`` for which something was found. ``found`` holds places in ``ids``, in order,
    with the nodes and scores found for them."""
    if found:
        place, node, score = map(np.concatenate, zip(*found))
        places, number = np.unique(place, return_inverse=True)
        yield pa.RecordBatch.from_arrays([pa.array(ids[places], pa.int64()), _entries(number, len(places), node, score, np.ones(len(node), bool))], ["node", "near"])


def _closest(ids: np.ndarray, close: np.ndarray, least: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """Each row's best ``most`` other nodes that score above its ``least``: row, node and score."""
    np.fill_diagonal(close, -2)
    most = min(most, len(ids))
    top = np.argpartition(-close, most - 1, axis=1)[:, :most]
    score = np.take_along_axis(close, top, axis=1)
    row, column = np.nonzero(score > np.maximum(least, -1.5)[:, None])
    return row, ids[top[row, column]], score[row, column]


def _along_projections(nodes: DataFrame, tasks: int) -> DataFrame:
    """Neighbours among the nodes that lie next to each other along one of PROJECTIONS random directions."""

    @F.arrow_udf("array<double>")
    def places(rows: pa.Array) -> pa.Array:
        unit = _matrix(rows)
        along = unit @ np.random.default_rng(0).normal(size=(unit.shape[1], PROJECTIONS))
        return pa.FixedSizeListArray.from_arrays(pa.array(along.astype(np.float64).ravel()), PROJECTIONS).cast(pa.list_(pa.float64()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, unit, found = batch["node"].to_numpy(), _matrix(batch["code"]), []
            turns = np.flatnonzero(np.diff(batch["direction"].to_numpy())) + 1
            for first, last in zip([0, *turns], [*turns, len(ids)]):
                for at in range(first, last, STRETCH):
                    part = slice(at, min(at + STRETCH, last))
                    row, node, score = _closest(ids[part], unit[part] @ unit[part].T, np.full(len(ids[part]), -1.5), DEGREE)
                    found.append((at + row, node, score))
            yield from _news(ids, found)

    placed = nodes.select("node", "code", F.posexplode(places("code")).alias("direction", "place"))
    ordered = placed.repartitionByRange("direction", "place").coalesce(tasks).sortWithinPartitions("direction", "place")
    return ordered.mapInArrow(compare, f"node long, near {_NEAR}")


def _tasks(lists: int) -> int:
    return -(-lists // LISTS_PER_TASK) or 1


def _merged(lists: DataFrame, news: DataFrame, most: int, tasks: int) -> DataFrame:
    """``lists`` (``node``, ``code``, ``near``) with ``news`` (``node``, ``near``) worked in. Only entries that are
    new stay fresh."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch["near"].flatten()
            owner = np.repeat(np.arange(len(batch)), batch["near"].value_lengths().to_numpy())
            fresh = near.field("fresh").to_numpy(zero_copy_only=False)
            top = _top(owner, near.field("node").to_numpy(), near.field("score").to_numpy(), fresh, most)
            yield pa.RecordBatch.from_arrays([batch["node"], batch["code"], _entries(top[0], len(batch), *top[1:])], ["node", "code", "near"])

    known = lists.withColumn("near", F.transform("near", lambda e: e.withField("fresh", F.lit(False))))
    every = known.unionByName(news, allowMissingColumns=True).groupBy("node")
    joined = every.agg(F.first("code", ignorenulls=True).alias("code"), F.flatten(F.collect_list("near")).alias("near"))
    return joined.coalesce(tasks).mapInArrow(shorten, f"node long, code binary, near {_NEAR}").checkpoint(eager=True)


def _groups(graph: DataFrame, tasks: int) -> DataFrame:
    """Each node ``at`` with its ``members``: nodes linked with it either way. Of the links to one node the
    closest 2 * DEGREE count, so that a node near to very many others is in no more groups than that."""
    links = graph.select("node", F.explode("near").alias("e")).select("node", F.col("e.node").alias("to"), "e.score", "e.fresh")
    rank = F.row_number().over(W.partitionBy("to").orderBy(F.desc("score"), "node"))
    links = links.withColumn("rank", rank).where(F.col("rank") <= 2 * DEGREE).coalesce(tasks)
    both = F.array(F.struct(F.col("node").alias("at"), F.col("to").alias("node")), F.struct(F.col("to").alias("at"), "node"))
    ends = links.select(F.explode(both).alias("ends"), "fresh").select("ends.*", "fresh")
    # A full list takes only what beats its last entry.
    least = F.when(F.size("near") >= DEGREE, F.element_at("near", -1)["score"]).otherwise(F.lit(-1.5)).cast("float")
    members = ends.join(graph.select("node", "code", least.alias("least")), "node").coalesce(tasks)
    return members.groupBy("at").agg(F.collect_list(F.struct("node", "code", "least", "fresh")).alias("members")).coalesce(tasks)


def _compare_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs inside each group, one of them fresh, that are better than what the nodes have: as many for each as its list holds."""
    for batch in batches:
        for at in range(0, len(batch), GROUPS_AT_ONCE):
            lists = batch["members"].slice(at, GROUPS_AT_ONCE)
            members = lists.flatten()
            ids, least, unit = members.field("node").to_numpy(), members.field("least").to_numpy(), _matrix(members.field("code"))
            known = ~members.field("fresh").to_numpy(zero_copy_only=False)
            ends, found = np.cumsum(lists.value_lengths().to_numpy()), []
            for start, end in zip(np.concatenate([[0], ends[:-1]]), ends):
                own, part = known[start:end], unit[start:end]
                if own.all():
                    continue
                close = part @ part.T
                close[np.ix_(own, own)] = -2
                close[ids[start:end, None] == ids[None, start:end]] = -2  # linked both ways: there twice
                row, node, score = _closest(ids[start:end], close, least[start:end], DEGREE)
                found.append((start + row, node, score))
            yield from _news(ids, found)


def neighbour_graph(codes: DataFrame) -> DataFrame:
    """Each ``node`` with its ``code`` and ``near``, the list of its nearest others, by NN-descent."""
    count = codes.count()
    tasks = _tasks(count)
    graph = _merged(codes.withColumn("near", F.array().cast(_NEAR)), _along_projections(codes, tasks), DEGREE, tasks)
    while True:
        graph = _merged(graph, _groups(graph, tasks).mapInArrow(_compare_members, f"node long, near {_NEAR}"), DEGREE, tasks)
        if _changed(graph) <= LEAST_CHANGE * DEGREE * count:
            return graph


def _changed(lists: DataFrame) -> int:
    return lists.agg(F.sum(_fresh())).first()[0] or 0


def _fresh() -> Column:
    return F.size(F.filter("near", lambda e: e["fresh"]))


def _compare_with_query(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each group that are closer to the query ``node`` than its ``least``."""
    for batch in batches:
        for at in range(0, len(batch), GROUPS_AT_ONCE):
            part = batch.slice(at, GROUPS_AT_ONCE)
            members = part["members"].flatten()
            row = np.repeat(np.arange(len(part)), part["members"].value_lengths().to_numpy())
            score = np.einsum("ij,ij->i", _matrix(part["code"])[row], _matrix(members.field("code")))
            query, ids = part["node"].to_numpy(), members.field("node").to_numpy()
            good = (score >= part["least"].to_numpy()[row]) & (query[row] != ids)
            yield from _news(query, [(row[good], ids[good], score[good])])


def search(starts: DataFrame, graph: DataFrame) -> DataFrame:
    """The best nodes found for each ``node`` of ``starts``, itself included: ``at``, ``node``.

    A query begins with its own list. Every round looks at the neighbours of the best BEAM nodes not looked at
    yet, until hardly any list changes.
    """
    member = F.transform("members", lambda m: F.struct(m["node"].alias("node"), m["code"].alias("code")))
    every = _tasks(graph.count())
    links = _groups(graph, every).select(F.col("at").alias("via"), member.alias("members")).checkpoint(eager=True)
    all_fresh = F.transform("near", lambda e: e.withField("fresh", F.lit(True)))
    seen = graph.join(starts, "node", "left_semi").withColumn("near", all_fresh).coalesce(every).checkpoint(eager=True)
    count = seen.count()
    tasks = _tasks(count * BEAM // DEGREE)
    least = F.when(F.size("near") >= BEAM, F.element_at("near", -1)["score"]).otherwise(F.lit(-1.5)).cast("float").alias("least")
    while _changed(seen) > LEAST_CHANGE * BEAM * count:
        ahead = seen.select("node", "code", least, F.explode(F.filter("near", lambda e: e["fresh"])["node"]).alias("via"))
        pairs = ahead.join(links, "via").select("node", "code", "least", "members").coalesce(tasks)
        seen = _merged(seen, pairs.mapInArrow(_compare_with_query, f"node long, near {_NEAR}"), BEAM, tasks)
    return seen.select(F.col("node").alias("at"), F.explode(F.array_append(F.col("near")["node"], F.col("node"))).alias("node"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest other rows found for each ``vec_id`` of ``queries``, by cosine, ties to the smaller id:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score``. All rows of ``vectors`` (``vec_id``, ``embedding``) are
    candidates. Vectors that are null, zero or hold a null or non-finite number take no part."""
    checkpoint_root(vectors.sparkSession)
    rows = _usable(vectors).checkpoint(eager=True)
    tasks = _tasks(rows.count())
    # Of equal vectors, a result can only show the first k besides the query itself.
    order = F.row_number().over(W.partitionBy("embedding").orderBy("vec_id"))
    first = rows.withColumn("order", order).where(F.col("order") <= k + 1)
    nodes = first.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("members")).coalesce(tasks).checkpoint(eager=True)
    asked = rows.join(queries.select("vec_id").distinct(), "vec_id", "left_semi")
    asked = asked.join(nodes.select("embedding", "node"), "embedding").select(F.col("vec_id").alias("query_id"), F.col("node").alias("at")).coalesce(tasks).checkpoint(eager=True)
    codes = nodes.select("node", _rounded(F.col("embedding")).alias("code")).checkpoint(eager=True)
    found = search(asked.select(F.col("at").alias("node")).distinct(), neighbour_graph(codes))

    @F.arrow_udf("double")
    def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(np.einsum("ij,ij->i", _unit(a), _unit(b)) if len(a) else [], pa.float64())

    own = nodes.select(F.col("node").alias("at"), F.col("embedding").alias("own"))
    scored = found.join(own, "at").join(nodes, "node").coalesce(tasks).select("at", "members", cosine("own", "embedding").alias("score"))
    listed = asked.join(scored, "at").select("query_id", F.explode("members").alias("vec_id"), "score").where("vec_id != query_id")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return listed.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
