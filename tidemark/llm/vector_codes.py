"""Compression of vectors to a few bytes by product quantisation in whole numbers.

Vectors are cut in equal parts, and every part is replaced by the nearest entry of its
position's codebook. All arithmetic is on whole numbers, so results do not depend on how
the table is partitioned. In any one dimension few different numbers occur: for each of them the squared
differences to all entries are tabulated once, and the distances of a part are sums of rows of these tables.

Each round sends the codebooks to all tasks, and each task returns one sum for every entry, so what passes
through the driver has the size of the codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import written

# Vectors coded at once in a task.
_BLOCK = 2048


def part_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each part to each codebook entry, by gathers from tables of distinct values."""
    total = np.zeros((len(parts), len(entries)), np.int64)
    for values, words in zip(parts.T, entries.T):
        distinct, code = np.unique(values, return_inverse=True)
        total += ((distinct[:, None] - words) ** 2)[code]
    return total


def assign(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part (the first of equals), and the squared distances summed over the parts."""
    codes, error = np.zeros((len(vectors), len(books)), np.int64), np.zeros(len(vectors), np.int64)
    for i, (parts, book) in enumerate(zip(np.split(vectors, len(books), axis=1), books)):
        distances = part_distances(parts, book)
        codes[:, i] = distances.argmin(1)
        error += distances.min(1)
    return codes, error


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, _BLOCK):
            rows = batch.slice(at, _BLOCK)
            yield rows, rows.column("vector").flatten().to_numpy().reshape(-1, width)


def _refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with each entry moved to the mean, rounded down, of the parts nearest to it."""
    n_parts, n_entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the parts of an entry.
        sums = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for _, block in _blocks(batches, n_parts * width):
            codes, _ = assign(block, books)
            for i, parts in enumerate(np.split(block, n_parts, axis=1)):
                np.add.at(sums[i], codes[:, i], np.column_stack([parts, np.ones(len(parts), np.int64)]))
        used = np.flatnonzero(np.repeat(sums[:, :, -1] > 0, width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], ["place", "total"])

    found = vectors.select("vector").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros((n_parts, n_entries, width + 1), np.int64)
    sums.ravel()[found.column("place").to_numpy()] = found.column("total").to_numpy()
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books)


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (floor of ``scale`` times each component) of all sound vectors."""
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>")).where(sound)
    # Within this range the error of a vector of any usual length fits 64 bits.
    most = float(1 << 24)
    cut = lambda x: F.greatest(F.lit(-most), F.least(F.lit(most), F.floor(x * scale).cast("double"))).cast("long")
    return rows.select("vec_id", "label", F.transform("embedding", cut).alias("vector"))


def compress(vectors: DataFrame, n_parts: int = 4, n_entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``codes`` and ``error`` of each vector, and the codebooks (part, entry, component).

    Needs ``vec_id``, ``embedding`` and ``label``. Left out are vectors that are null or hold null or
    non-finite components. Components become whole numbers, the floor of ``scale`` times their
    value, cut to 24 bits and a sign. The codebooks start as the parts of the vectors with the ``n_entries``
    smallest ids (equal ids by label and vector) and are refined in ``rounds`` rounds. An entry that no
    part is nearest to stays as it is. Vectors of another length than the first one's, or whose length does
    not divide by ``n_parts``, have null ``codes`` and ``error``. An empty table has empty codebooks.
    """
    rows = written(whole_numbers(vectors, scale), "whole-vectors")
    length = rows.orderBy("vec_id", "label", "vector").select(F.size("vector")).first()
    width = length[0] // n_parts if length and length[0] % n_parts == 0 else 0
    fits = F.size("vector") == width * n_parts if width else F.lit(False)
    same = rows.where(fits)
    first = same.orderBy("vec_id", "label", "vector").limit(n_entries).select("vector").collect()
    books = np.array([r.vector for r in first], np.int64).reshape(len(first), n_parts, width).transpose(1, 0, 2)
    for _ in range(rounds if width else 0):
        books = _refined(same, books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, numbers in _blocks(batches, n_parts * width):
            codes, error = assign(numbers, books)
            columns = [block.column("vec_id"), block.column("label"), pa.array(list(codes.astype(np.int32)), pa.list_(pa.int32())), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "codes", "error"])

    coded = same.mapInArrow(code, "vec_id long, label string, codes array<int>, error long")
    other = rows.where(~fits).select("vec_id", "label", F.lit(None).cast("array<int>").alias("codes"), F.lit(None).cast("long").alias("error"))
    return written(coded.union(other), "vector-codes"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in the order of part, entry and position, as decimals with commas between."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_error(coded: DataFrame) -> DataFrame:
    """Adds ``label_error``, the errors of all vectors of a label together; null counts as one label."""
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "own")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("own")), "left").drop("own")
