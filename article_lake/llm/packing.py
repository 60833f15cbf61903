"""Packing token sequences into as few training sequences as possible."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from article_lake.llm.tokens import word_tokenizer
from article_lake.session import run_folder

#: Pieces that one task packs together.
GROUP_PIECES = 20_000


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids, then ``end_id``, in pieces of at most ``capacity``: ``doc_id``, ``piece``,
    ``start`` (ids of the document before it), ``length`` and ``ids`` (little-endian unsigned 32-bit).

    Only the first piece may be shorter than ``capacity``. A null or empty text is ``end_id`` alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            source, piece, start, parts = [], [], [], []
            for row, ids in enumerate(word_tokenizer(tokenizer).encode(batch["text"].to_pylist())):
                ids += end
                n = len(ids) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for i, (a, b) in enumerate(zip(edges, edges[1:])):
                    source.append(row)
                    piece.append(i)
                    start.append(a)
                    parts.append(ids[4 * a : 4 * b])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(source, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                    pa.array([len(p) // 4 for p in parts], pa.int64()), pa.array(parts, pa.binary()),
                ],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can beat, from dual feasible functions.

    Such a function changes lengths so that whatever fits into a bin still does; the changed total then
    needs its bins. One kind rounds lengths near the capacity up to it and drops as short ones, the
    other rounds to multiples of a fraction.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    best = -(-int(counts @ sizes) // capacity)
    below = np.cumsum(counts * sizes)
    many = np.cumsum(counts[::-1])[::-1]  # pieces of each length or more
    for short in range(1, capacity // 2 + 1):
        whole = int(many[capacity - short + 1])
        between = int(below[capacity - short] - below[short - 1])
        best = max(best, whole + -(-between // capacity))
    for k in range(1, 33):
        scaled = sizes * (k + 1)
        changed = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int(counts @ changed) // (capacity * k)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's bin and offset, and each bin's free space."""
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_spaces = 0  # bit s: some bin has s free
    free: list[int] = []
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = open_spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                open_spaces &= ~(1 << space)
        else:
            space, chosen = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = chosen, capacity - space
        free[chosen] = rest = space - length
        by_space[rest].append(chosen)
        open_spaces |= 1 << rest
    return bins, offsets, np.array(free, np.int64)


def _pack_groups(capacity: int):
    """Packs each group; ``again`` marks the pieces of its emptiest bins if the bound leaves a gap."""

    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        bins, offsets, free = best_fit(lengths, capacity)
        gap = len(free) - fewest_bins(lengths, capacity)
        again = np.zeros(len(free), bool)
        if gap:
            again[np.argsort(-free, kind="stable")[: 8 * gap + 8]] = True
        out = table.append_column("bin", pa.array(bins)).append_column("offset", pa.array(offsets))
        return out.append_column("again", pa.array(again[bins]))

    return pack


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences hold at most ``capacity`` and no gaps.

    Full pieces are sequences of their own. The others are dealt out at random, and each group is packed
    by best-fit decreasing. Where a group needs more bins than its lower bound, the pieces of its
    emptiest bins are exchanged with those of other groups and packed again, as long as that saves bins.
    Lengths have to be from 1 to ``capacity``; rows without a length are left out.
    """
    spark = pieces.sparkSession
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    row = F.struct(*(pieces[f"`{c}`"] for c in columns)).alias("row")
    folder = run_folder(spark, "packing")
    pieces.where("length > 0").select(F.monotonically_increasing_id().alias("number"), F.col("length").cast("long"), row).write.option("compression", "zstd").parquet(f"{folder}/pieces")
    stored = spark.read.parquet(f"{folder}/pieces")
    whole = stored.where(F.col("length") == capacity).select("row", (-1 - F.col("number")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    places: list[DataFrame] = []
    todo, turn, before = stored.where(F.col("length") < capacity).select("number", "length"), 0, None
    schema = "number long, length long, group long, bin long, offset long, again boolean"
    while True:
        groups = max(1, -(-todo.count() // GROUP_PIECES))
        dealt = todo.select("number", "length", F.pmod(F.xxhash64("number", F.lit(turn)), F.lit(groups)).alias("group"))
        dealt.groupBy("group").applyInArrow(_pack_groups(capacity), schema).write.parquet(f"{folder}/turn{turn}")
        packed = spark.read.schema(schema).parquet(f"{folder}/turn{turn}").withColumn("turn", F.lit(turn))
        bins = packed.groupBy("group", "bin").agg(F.first("again").alias("again"))
        used, again = bins.agg(F.count("*"), F.count_if("again")).first()
        if before is not None and used >= before:
            break  # the exchange saved nothing, so the earlier places hold
        if places:
            places[-1] = places[-1].where("NOT again")
        places.append(packed)
        if not again or groups == 1:
            break
        todo, turn, before = packed.where("again").select("number", "length"), turn + 1, again
    placed = reduce(DataFrame.unionAll, places)
    sequence = F.shiftleft(F.col("turn").cast("long"), 56) + F.shiftleft("group", 32) + F.col("bin")
    # There is a place for every piece, which is too much to broadcast however small the table at hand.
    placed = placed.select("number", sequence.alias("sequence_id"), "offset").hint("merge")
    shared = stored.where(F.col("length") < capacity).join(placed, "number").select("row", "sequence_id", "offset")
    return whole.unionAll(shared).select("row.*", "sequence_id", "offset")
