"""Dropping lines that many documents share, by bitmaps instead of rewritten texts."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from article_lake.session import run_folder

#: A line counts as shared once this many documents hold it.
MIN_DOCS = 10

_EMPTY = np.uint64(xxhash.xxh3_64_intdigest(b"")).astype(np.int64)
_LINES = "key long, doc_id long, version long, line int"


def _version(text: Column) -> Column:
    """Tells apart rows that share a ``doc_id``, or have none, but differ in text."""
    return F.xxhash64(text)


def line_keys(docs: DataFrame) -> DataFrame:
    """A 64-bit hash of every line that isn't blank, trimmed and with A-Z in lower case, and its place.
    (Among 10^12 lines, some 30,000 pairs share a hash by chance; one only matters if shared lines do.)"""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = [np.zeros(0, np.int64)], []
            for text in batch["text"]:
                lines = (text.as_py() or "").encode().lower().split(b"\n")
                counts.append(len(lines))
                keys.append(np.fromiter(map(xxhash.xxh3_64_intdigest, map(bytes.strip, lines)), np.uint64, len(lines)).view(np.int64))
            key = np.concatenate(keys)
            row = np.repeat(np.arange(len(counts)), counts)
            line = np.arange(len(key)) - np.repeat(np.cumsum(counts) - counts, counts)
            full = key != _EMPTY
            of_row = pa.array(row[full])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[full]), batch["doc_id"].take(of_row), batch["version"].take(of_row), pa.array(line[full], pa.int32())],
                names=["key", "doc_id", "version", "line"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), _version(F.col("text")).alias("version"), "text")
    return rows.mapInArrow(hashed, _LINES)


def _starts(table: pa.Table, *names: str) -> np.ndarray:
    """Whether each row differs from the one before it in any of the columns."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for name in names:
        values = table[name].combine_chunks()
        for array in (values.fill_null(0).to_numpy(), values.is_null().to_numpy(zero_copy_only=False)):
            new[1:] |= array[1:] != array[:-1]
    return new


def _documents(table: pa.Table) -> np.ndarray:
    """1 at the first line of each document within each key, else 0. Equal rows have that line in the
    same place, and each of them counts."""
    first = np.flatnonzero(_starts(table, "key", "doc_id", "version"))
    line = table["line"].to_numpy()
    return (line == np.repeat(line[first], np.diff(np.r_[first, len(line)]))).astype(np.int32)


def _shared(min_docs: int, keep_first: bool):
    """Reads lines sorted by key and place; returns those to drop, without their key.

    The first and the last key of a task may go on in its neighbours. All their lines are returned with
    the key, and the first of them with the number of documents, so that they can be settled together.
    """

    def out(table: pa.Table, key: pa.Array | pa.ChunkedArray, docs: np.ndarray) -> Iterator[pa.RecordBatch]:
        place = [table[name] for name in ("doc_id", "version", "line")]
        yield from pa.table([key, *place, pa.array(docs, pa.int32())], names=["key", "doc_id", "version", "line", "docs"]).to_batches()

    def inner(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        key = table["key"].to_numpy()
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        size = np.diff(np.r_[first, len(key)])
        drop = np.repeat(np.add.reduceat(_documents(table), first) >= min_docs, size)
        if keep_first:  # equal rows share the first place
            places = np.cumsum(_starts(table, "key", "doc_id", "version", "line"))
            drop &= places != np.repeat(places[first], size)
        table = table.filter(pa.array(drop))
        yield from out(table, pa.nulls(table.num_rows, pa.int64()), np.zeros(table.num_rows, np.int32))

    def edge(table: pa.Table) -> Iterator[pa.RecordBatch]:
        docs = np.zeros(table.num_rows, np.int32)
        docs[0] = _documents(table).sum()
        yield from out(table, table["key"], docs)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # lines of the latest key, which may go on
        ended = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch["key"].to_numpy()
            cuts = np.flatnonzero(key[1:] != key[:-1]) + 1
            start = 0
            if held and held[0]["key"][0].as_py() == key[0]:
                start = int(cuts[0]) if len(cuts) else len(key)
                held.append(batch.slice(0, start))
                if start == len(key):
                    continue
            if held:
                yield from (inner if ended else edge)(pa.Table.from_batches(held))
                ended += 1
            elif len(cuts):  # the task's first key ends in its first batch
                start = int(cuts[0])
                yield from edge(pa.Table.from_batches([batch.slice(0, start)]))
                ended += 1
            last = int(cuts[-1]) if len(cuts) else 0
            yield from inner(pa.Table.from_batches([batch.slice(start, last - start)]))
            held = [batch.slice(last)]
        if held:
            yield from edge(pa.Table.from_batches(held))

    return stream


def _bitmap(lines: Column) -> Column:
    """The compressed bitmap without the given lines; lines behind its end are kept."""

    @F.arrow_udf("binary")
    def pack(groups: pa.Array) -> pa.Array:
        out = []
        for group in groups:
            dropped = group.values.to_numpy()
            keep = np.ones((int(dropped.max()) // 8 + 1) * 8, bool)  # whole bytes: padding would drop lines
            keep[dropped] = False
            out.append(zlib.compress(np.packbits(keep).tobytes()))
        return pa.array(out, pa.binary())

    return pack(lines)


def keep_bitmaps(docs: DataFrame, min_docs: int = MIN_DOCS, keep_first: bool = False) -> DataFrame:
    """Which lines to keep, for each document that loses any: ``doc_id``, ``version`` and ``keep``.

    Lines that ``min_docs`` documents or more hold go from all of them; with ``keep_first`` the first one,
    by ``doc_id`` and position, stays. Every row is a document of its own; rows with equal ``doc_id`` and text
    keep the same lines.

    The hashes are dealt out in ranges of key and place, so a line that a third of all documents share is
    spread over many tasks.
    """
    spark = docs.sparkSession
    order = ("key", "doc_id", "version")
    found = line_keys(docs).repartitionByRange(*order).sortWithinPartitions(*order, "line").mapInArrow(_shared(min_docs, keep_first), _LINES + ", docs int")
    folder = run_folder(spark, "shared_lines")
    found.write.parquet(folder)
    found = spark.read.parquet(folder)
    place = F.struct("doc_id", "version", "line")
    edges = found.where("docs > 0").groupBy(F.col("key").alias("edge")).agg(F.sum("docs").alias("n"), F.min(place).alias("first"))
    # At most two keys per task, so the broadcast stays small.
    edges = F.broadcast(edges.where(F.col("n") >= min_docs).drop("n"))
    settled = found.where("key IS NOT NULL").join(edges, F.col("key") == F.col("edge"))
    if keep_first:
        settled = settled.where(place != F.col("first"))
    columns = ("doc_id", "version", "line")
    dropped = found.where("key IS NULL").select(*columns).unionAll(settled.select(*columns)).distinct()
    return dropped.groupBy("doc_id", "version").agg(F.collect_list("line").alias("lines")).select("doc_id", "version", _bitmap(F.col("lines")).alias("keep"))


def _kept_text(text: Column, keep: Column) -> Column:
    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def rebuild(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        out, total, dropped = [], [], []
        for text, bitmap in zip(texts, bitmaps):
            lines = (text.as_py() or "").split("\n")
            total.append(len(lines))
            if bitmap.is_valid:
                keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap.as_py()), np.uint8))
                lines = [line for line, kept in zip(lines, keep.tolist()) if kept] + lines[len(keep) :]
            out.append("\n".join(lines))
            dropped.append(total[-1] - len(lines))
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(total, pa.int64()), pa.array(dropped, pa.int64())], ["text", "n_lines", "n_dropped"])

    return rebuild(text, keep)


def _with_lines(docs: DataFrame, min_docs: int, keep_first: bool) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, and what is left of its text as the struct ``lines``."""
    bitmaps = keep_bitmaps(docs, min_docs, keep_first).select(F.col("doc_id").alias("of_id"), F.col("version").alias("of_version"), "keep")
    row = F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row")
    rows = docs.select(row, _version(F.col("text")).alias("version"))
    joined = rows.join(bitmaps, F.col("row.doc_id").cast("long").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version")), "left")
    return joined.select("row", _kept_text(F.col("row.text"), F.col("keep")).alias("lines"))


def drop_shared_lines(docs: DataFrame, min_docs: int = MIN_DOCS, keep_first: bool = False) -> DataFrame:
    """``docs`` with a struct ``lines`` in place of ``text``: the remaining ``text``, ``n_lines`` before and
    ``n_dropped``. A null or empty text is one blank line, and blank lines stay. A column that is called
    ``lines`` already gives way; ``shorten_texts`` keeps all columns."""
    others = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("text", "lines")]
    return _with_lines(docs, min_docs, keep_first).select(*others, "lines")


def shorten_texts(docs: DataFrame, min_docs: int = MIN_DOCS, keep_first: bool = False) -> DataFrame:
    """``docs`` with all their columns, and ``text`` without the lines that ``drop_shared_lines`` drops."""
    columns = [F.col("lines.text").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    return _with_lines(docs, min_docs, keep_first).select(*columns)
