"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds 64 bits; two documents are linked when at most
``max_distance`` bits differ. Candidates come from an embedding of fingerprints
into a grid: each pair of adjacent bits is a segment whose coordinate is its
number of set bits. The Manhattan distance of two grid points never exceeds the
number of differing bits, so a range join on the grid loses no link, and each
candidate's bits are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, written

SEED = 42
_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
_BLOCK = 1 << 16


def _signed(value: int) -> int:
    value &= (1 << 64) - 1
    return value - (1 << 64) if value >> 63 else value


def text_fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """Fingerprint of UTF-8 text as a signed 64-bit integer; 0 for a text without words.

    Words are runs without ASCII white space, with A-Z in lower case. A bit is set
    when it is set in more than half of the shingles' XXH64 hashes, repeats included.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest, n = xxhash.xxh64_intdigest, len(words) - size + 1
    counts = np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        spans = zip(starts[at : min(n, at + _BLOCK)].tolist(), ends[at + size - 1 : at + size - 1 + _BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``bits`` (long) of every document; null and blank texts have 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [text_fingerprint(x.as_py(), shingle_words) for x in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, bits long")


def _grid_groups(max_distance: int) -> list[tuple[int, list[int]]]:
    """Radius and segments of each group of coordinates.

    Radii plus one add up to ``max_distance + 1``: points within that distance lie
    within the radius of at least one group.
    """
    radii = [1] * ((max_distance + 1) // 2) + [0] * (1 - max_distance % 2)
    cuts = [round(i * _SEGMENTS / len(radii)) for i in range(len(radii) + 1)]
    return [(radius, list(range(a, b))) for radius, a, b in zip(radii, cuts, cuts[1:])]


def fingerprint_links(distinct: DataFrame, max_distance: int = 4) -> DataFrame:
    """Pairs of ``bits`` values (``x``, ``y``) that differ in 1 to ``max_distance`` bits.

    ``distinct`` has one row per value. A pair may come out once per group of coordinates.
    """
    if not 0 <= max_distance < _SEGMENTS:
        raise ValueError("max_distance must lie between 0 and 31")
    bits = F.col("bits")
    high, low = F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(_LOW_BITS)), bits.bitwiseAND(F.lit(_LOW_BITS))
    # Each pair of bits becomes its own number of set bits: 00, 01 or 10.
    point = F.shiftleft(high.bitwiseAND(low), 1).bitwiseOR(high.bitwiseXOR(low))

    def cell(group: int, key: Column, below: bool) -> Column:
        return F.struct(F.lit(group).alias("g"), key.alias("key"), F.lit(below).alias("below"))

    cells, probes = [], []
    for group, (radius, segments) in enumerate(_grid_groups(max_distance)):
        mask = F.lit(_signed(sum(3 << 2 * s for s in segments)))
        own = F.col("point").bitwiseAND(mask)
        cells.append(cell(group, own, False))
        probes.append(cell(group, own, False))
        for s in segments if radius else []:
            count = F.shiftrightunsigned("point", 2 * s).bitwiseAND(F.lit(3))
            less = F.when(count == 2, _signed(3 << 2 * s)).when(count == 1, _signed(1 << 2 * s))
            probes.append(F.when(count > 0, cell(group, own.bitwiseXOR(less), True)))
    points = distinct.select("bits", point.alias("point"))
    left = points.select(F.col("bits").alias("x"), F.inline(F.array(*cells))).drop("below")
    right = points.select(F.col("bits").alias("y"), F.inline(F.array_compact(F.array(*probes))))
    near = F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_distance
    return left.join(right, ["g", "key"]).where(near & (F.col("below") | (F.col("x") < F.col("y")))).select("x", "y")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's
    own id included. Copies share a fingerprint and count as one point of the grid, so a
    group of copies adds no pairs. Texts without words share fingerprint zero. Repeated
    rows are all returned; other columns are ignored; an empty table gives no rows.
    """
    rows = written(fingerprints(docs, shingle_words), "fingerprints")
    classes = rows.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    classes = written(classes, "fingerprint-classes")
    links = fingerprint_links(classes.select("bits"), max_distance).distinct()
    named = links.join(classes.toDF("x", "a"), "x").join(classes.toDF("y", "b"), "y").select("a", "b")
    groups = connected_components(named).toDF("first_id", "component")
    classes = classes.join(groups, "first_id", "left").select("bits", F.coalesce("component", "first_id").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return rows.join(classes, "bits").select("doc_id", digits.alias("fingerprint"), "component_id")
