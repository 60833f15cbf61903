"""Near-duplicates by SimHash fingerprints that differ in few bits.

Two fingerprints within ``d`` bits agree closely in at least one of some parts of their bits. The parts
hold bits that correlate, and each gets a threshold of its own; the thresholds add up to what the
generalised pigeonhole principle asks for and are chosen by dynamic programming on estimated candidate
counts. A part within ``t`` bits is found as equality on the part less some ``t`` of its bits, so
every probe is a grouping by masked bits, and candidates are verified inside their group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from article_lake.operators.graph import connected_components
from article_lake.session import checkpoint_root

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Fingerprints that are compared with each other at once; larger groups are split by further bits.
GROUP_CODES = 1024
#: Shingle hashes counted together.
_CHUNK = 500_000


def _hashes(text: str, size: int) -> np.ndarray:
    """XXH64 with seed 42 of every shingle of words, A-Z in lower case; all words if there are fewer."""
    words = text.encode().lower().split()
    if len(words) <= size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), 42)] if words else [], np.uint64)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(words) - size + 1)


def _majority(groups: list[np.ndarray]) -> np.ndarray:
    """For each group of hashes the bits that more than half of them have; none for an empty group."""
    sizes = np.array([len(g) for g in groups])
    out = np.zeros(len(groups), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    hashes = np.concatenate(groups)
    starts = np.cumsum(sizes) - sizes
    # Eight counters share a word and are read before 256 rows could overflow them.
    blocks = -(-sizes[full] // 255)
    first = np.cumsum(blocks) - blocks
    block_starts = np.repeat(starts[full], blocks) + 255 * (np.arange(blocks.sum()) - np.repeat(first, blocks))
    lanes = np.uint64(0x0101010101010101)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & lanes, block_starts)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for byte in range(8):
            most = 2 * counts[:, byte] > sizes[full]
            out[full] |= most.astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def fingerprints(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of each whole text, as a signed long: a bit is set if more than half of the
    shingles' hashes have it. A text without words, or a null one, has fingerprint zero."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        out, groups, held = [np.zeros(0, np.uint64)], [], 0
        for text in texts:
            groups.append(_hashes(text.as_py() or "", size))
            held += len(groups[-1])
            if held >= _CHUNK:
                out.append(_majority(groups))
                groups, held = [], 0
        out.append(_majority(groups))
        return pa.array(np.concatenate(out).view(np.int64))

    return simhash(text)


def _agreement(codes: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many set each pair of bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            code = np.ascontiguousarray(batch["code"].to_numpy())
            bits = np.unpackbits(code.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            n += len(code)
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS + 1)), pa.array([*both.ravel().tolist(), float(n)])], names=["cell", "n"])

    cells = codes.mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect()  # 4,097 numbers
    flat = np.zeros(BITS * BITS + 1)
    for cell, n in cells:
        flat[cell] = n
    return int(flat[-1]), flat[:-1].reshape(BITS, BITS)


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of about equal size, each grown by the bit most correlated with it."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    free = set(range(BITS))
    out = []
    for left in range(parts, 0, -1):
        part = [min(free, key=lambda b: (p[b] * (1 - p[b]), b))]
        free.remove(part[0])
        for _ in range(-(-(len(free) + 1) // left) - 1):
            part.append(max(free, key=lambda b: (related[b, part].sum(), -b)))
            free.remove(part[-1])
        out.append(part)
    return out


def expected_work(n: int, both: np.ndarray, part: list[int], distance: int) -> float:
    """Rows and candidate pairs if ``part`` may differ in up to ``distance`` bits; -1 leaves it out.

    Pairs are estimated from how often two fingerprints agree in each bit.
    """
    if distance < 0:
        return 0.0
    p = np.diag(both)[part] / max(n, 1)
    agree = p * p + (1 - p) ** 2
    chance = np.zeros(distance + 1)  # of a pair that differs in 0, 1, ... bits of the part
    chance[0] = 1
    for a in agree:
        chance[1:] = chance[1:] * a + chance[:-1] * (1 - a)
        chance[0] *= a
    return n * comb(len(part), distance) + n * n / 2 * float(chance.sum())


def probe_masks(n: int, both: np.ndarray, distance: int) -> list[int]:
    """Bit masks such that fingerprints within ``distance`` bits are equal under at least one of them.

    With thresholds t over m parts that is sure if the sum of (t + 1) is ``distance`` + 1. Dynamic
    programming shares these units out among the parts, for each number of parts; the least work wins.
    """
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for count in range(1, distance + 3):
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for part in correlated_parts(n, both, count):
            longer: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for spent, (work, chosen) in plans.items():
                for units in range(distance + 2 - spent):
                    total = work + expected_work(n, both, part, units - 1)
                    if total < longer.get(spent + units, (float("inf"),))[0]:
                        longer[spent + units] = (total, [*chosen, (part, units - 1)])
            plans = longer
        best = min(best, plans[distance + 1], key=lambda plan: plan[0])
    return [sum(1 << b for b in set(part) - set(out)) for part, t in best[1] if t >= 0 for out in combinations(part, t)]


def _finer(mask: int, distance: int) -> list[int]:
    """``mask`` with one of ``distance`` + 1 parts of the other bits added, which are equal in one part."""
    others = [b for b in range(BITS) if not mask >> b & 1]
    return [mask | sum(1 << b for b in others[i :: distance + 1]) for i in range(distance + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _verified(codes: Column, distance: int) -> Column:
    """For each group of fingerprints, those linked inside it, with the smallest one they reach."""

    @F.arrow_udf("array<struct<a long, b long>>")
    def link(groups: pa.Array) -> pa.Array:
        out = []
        for group in groups:
            code = np.sort(group.values.to_numpy())
            near = np.bitwise_count((code[:, None] ^ code[None, :]).view(np.uint64)) <= distance
            label = np.arange(len(code))
            while True:
                lower = np.where(near, label[None, :], len(code)).min(axis=1)
                lower = lower[lower]
                if (lower == label).all():
                    break
                label = lower
            out.append([{"a": a, "b": b} for a, b in zip(code.tolist(), code[label].tolist()) if a != b])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return link(codes)


def near_links(codes: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges ``(a, b)`` that join all of the distinct fingerprints ``code`` within ``distance`` bits of each
    other, directly or through others. Each group of candidates gives fewer edges than it has members.

    A group with too many members to compare is split by more of its bits, with the same guarantee, so
    no task gets a large group and no pair is lost. At most 2^b fingerprints agree in all but b bits,
    which ends the splitting.
    """
    spark = codes.sparkSession
    masks = probe_masks(*_agreement(codes), distance)
    rows = codes.select("code", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"))
    links = []
    while True:
        keyed = rows.withColumn("part", F.col("code").bitwiseAND(F.col("mask")))
        sizes = keyed.groupBy("mask", "part").agg(F.count("*").alias("n")).where("n > 1")
        sized = keyed.join(sizes, ["mask", "part"]).checkpoint(eager=True)
        groups = sized.where(F.col("n") <= GROUP_CODES).groupBy("mask", "part").agg(F.collect_list("code").alias("codes"))
        links.append(groups.select(F.explode(_verified(F.col("codes"), distance)).alias("e")).select("e.a", "e.b"))
        large = sized.where(F.col("n") > GROUP_CODES)
        used = [r["mask"] for r in large.select("mask").distinct().collect()]  # a handful of bit masks
        if not used:
            break
        split = spark.createDataFrame([(m, _signed(f)) for m in used for f in _finer(m % (1 << BITS), distance)], "mask long, finer long")
        rows = large.join(F.broadcast(split), "mask").select("code", F.col("finer").alias("mask"))
    out = links[0]
    for more in links[1:]:
        out = out.unionAll(more)
    return out.distinct()


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row: the smallest ``doc_id`` that links of up to
    ``distance`` bits lead to. Texts without words are linked like any others; a null ``doc_id`` is smaller
    than none, so it names no group that has another."""
    checkpoint_root(docs.sparkSession)
    coded = docs.select(F.col("doc_id").cast("long"), fingerprints(F.col("text"), size).alias("fingerprint")).checkpoint(eager=True)
    codes = coded.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("first")).checkpoint(eager=True)
    labels = connected_components(near_links(codes.select("code"), distance))
    grouped = codes.join(labels, codes["code"] == labels["node"], "left").select("code", "first", F.coalesce("label", "code").alias("label"))
    firsts = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    named = grouped.join(firsts, "label").select("code", "component_id")
    return coded.join(named, coded["fingerprint"] == named["code"]).select("doc_id", "fingerprint", "component_id")
