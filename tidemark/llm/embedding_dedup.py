"""Near-duplicate embeddings by an inverted multi-index.

Vectors are cut in halves, and each half has a codebook of its own; a pair of codewords is a
cell of the product grid. A vector lies in its nearest cell and visits other cells nearest
first, until a neighbour at the least similarity would lie in a cell visited with the wanted
probability. How far that is gets measured: sampled vectors are compared with the whole table, and
the visits go far enough to find their links. Vectors that meet in a cell are compared exactly.

Equal vectors form a class and count as one. Large cells are cut in blocks that are
compared pairwise by separate tasks, and each comparison returns counts and a spanning forest
of its links instead of the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, written

# The codebooks are fitted on about this many vectors, whatever the table's size.
SAMPLE_ROWS = 20_000
# So many of them are compared with all vectors of their label, to measure how far visits must go.
QUERY_ROWS = 1_000
# Visiting a cell costs about as much as this many comparisons.
CELL_ROWS = 200
MOST_CODEWORDS = 1_024


def _units(column: pa.Array, size: int) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _square_distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ words.T + (words**2).sum(1), 0)


def fit_codebook(points: np.ndarray, n_words: int, rounds: int = 8) -> np.ndarray:
    """Codewords of ``points`` by k-means from a fixed start; words without points stay where they are."""
    distinct = np.unique(points, axis=0)
    words = distinct[np.random.default_rng(0).permutation(len(distinct))[:n_words]].copy()
    for _ in range(rounds):
        nearest = _square_distances(points, words).argmin(1)
        sums, n = np.zeros_like(words), np.bincount(nearest, minlength=len(words))
        np.add.at(sums, nearest, points)
        words[n > 0] = sums[n > 0] / n[n > 0, None]
    return words


def border_distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Square distance from each point to the border between its own codeword's region and each other's."""
    squares = _square_distances(points, words)
    own = squares.argmin(1)
    apart = np.sqrt(_square_distances(words, words))[own]
    margin = squares - squares[np.arange(len(points)), own][:, None]
    return np.where(apart > 0, (margin / (2 * np.where(apart > 0, apart, 1))) ** 2, 0)


def visited_cells(first: np.ndarray, second: np.ndarray, reach: float) -> np.ndarray:
    """Cells of one vector in the order of a multi-sequence traversal, up to square distance ``reach``.

    ``first`` and ``second`` hold the distances of its halves to all codewords' regions.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a = a[: np.searchsorted(first[a], reach, "right")]
    deep = np.searchsorted(second[b], reach - first[a], "right")
    rows = np.repeat(np.arange(len(a)), deep)
    cols = np.arange(len(rows)) - np.repeat(np.cumsum(deep) - deep, deep)
    order = np.argsort(first[a[rows]] + second[b[cols]], kind="stable")
    return a[rows[order]] * len(second) + b[cols[order]]


def _nearest(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return _square_distances(points, words).argmin(1)


def needed_reach(queries: np.ndarray, links: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How far each query's traversal must go to visit the cell in which its link lies."""
    half, each = books[0].shape[1], np.arange(len(queries))
    near = border_distances(queries[:, :half], books[0]), border_distances(queries[:, half:], books[1])
    return near[0][each, _nearest(links[:, :half], books[0])] + near[1][each, _nearest(links[:, half:], books[1])]


def fit_grid(
    points: np.ndarray, queries: np.ndarray, links: np.ndarray, n_rows: int, least_reach: float, recall: float
) -> tuple[tuple[np.ndarray, np.ndarray], float]:
    """Codebooks and reach that find the share ``recall`` of ``links`` at the least cost for ``n_rows`` vectors of one label.

    Finer grids leave fewer vectors to compare in a cell but more cells to visit; both are
    counted on some of the points.
    """
    half = points.shape[1] // 2
    best, n_words = None, 1
    while n_words <= MOST_CODEWORDS and n_words <= len(points):
        books = fit_codebook(points[:, :half], n_words), fit_codebook(points[:, half:], n_words)
        reach = max(least_reach, float(np.quantile(needed_reach(queries, links, books), recall)) * (1 + 1e-9) if len(links) else 0)
        homes = _nearest(points[:, :half], books[0]) * len(books[1]) + _nearest(points[:, half:], books[1])
        share = np.bincount(homes, minlength=len(books[0]) * len(books[1])) / len(points)
        some = points[:500]
        near = border_distances(some[:, :half], books[0]), border_distances(some[:, half:], books[1])
        cells = [visited_cells(a, b, reach) for a, b in zip(*near)]
        cost = sum(len(c) * CELL_ROWS + share[c].sum() * n_rows for c in cells) / len(some)
        if best is None or cost < best[0]:
            best = cost, books, reach
        elif cost > 2 * best[0]:
            break
        n_words *= 2
    return best[1:]


def _farthest_links(classes: DataFrame, sample: pa.Table, size: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Sampled vectors that have links, and the least similar link of each in the whole table."""
    chosen = sample.slice(0, QUERY_ROWS)
    queries, ids, labels = _units(chosen.column("embedding").combine_chunks(), size), chosen.column("id").to_numpy(), np.array(chosen.column("label"))
    of_label = {label: np.flatnonzero(labels == label) for label in set(labels.tolist())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 4096):
                batch = whole.slice(at, 4096)
                units, own, names = _units(batch.column(2), size), batch.column(1).to_numpy(), np.array(batch.column(0))
                out = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
                for label in set(names.tolist()) & of_label.keys():
                    rows, asked = np.flatnonzero(names == label), of_label[label]
                    cosine = units[rows] @ queries[asked].T
                    cosine[(cosine < least) | (own[rows][:, None] == ids[asked])] = np.inf
                    far = cosine.argmin(0)
                    value = cosine[far, np.arange(len(asked))]
                    out.append((asked[value < np.inf], value[value < np.inf], rows[far[value < np.inf]]))
                query, value, row = (np.concatenate(o) for o in zip(*out))
                yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(value), batch.column(2).take(pa.array(row))], ["query", "cosine", "vector"])

    rows = classes.where(F.size("embedding") == size).select("label", "id", "embedding")
    found = rows.mapInArrow(run, "query long, cosine double, vector array<double>")
    found = found.groupBy("query").agg(F.min(F.struct("cosine", "vector"))["vector"].alias("vector")).toArrow()
    if not found.num_rows:
        return queries[:0], queries[:0]
    return queries[found.column("query").to_numpy()], _units(found.column("vector").combine_chunks(), size)


def _forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id reachable over the links of a block, for the ids of both sides."""
    top = np.iinfo(np.int64).max
    a, b = left.copy(), right.copy()
    while True:
        new_b = np.minimum(b, np.where(linked, a[:, None], top).min(0, initial=top))
        new_a = np.minimum(a, np.where(linked, new_b, top).min(1, initial=top))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def _compare(table: pa.Table, size: int, least: float) -> pa.Table:
    """Links between the visitors and the residents of a block."""
    home = table.column("home").to_numpy()
    ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
    units = _units(table.column("vector").combine_chunks(), size)
    guests, hosts = np.flatnonzero(~home), np.flatnonzero(home)
    out = []
    for at in range(0, len(guests), 1024):
        own = guests[at : at + 1024]
        linked = (units[own] @ units[hosts].T >= least) & (ids[own][:, None] < ids[hosts])
        rows, cols = linked.any(1), linked.any(0)
        if not rows.any():
            continue
        linked, own, other = linked[rows][:, cols], own[rows], hosts[cols]
        roots = _forest(linked, ids[own], ids[other])
        out.append((ids[own], linked @ copies[other], roots[0]))
        out.append((ids[other], copies[own] @ linked, roots[1]))
    columns = [np.concatenate([o[i] for o in out] or [np.zeros(0, np.int64)]) for i in range(3)]
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["id", "n", "root"])


def _in_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Gives residents and visitors of crowded cells a block each, and pairs all blocks of a cell."""
    cell = ["label", "size", "cell"]
    crowd = rows.groupBy(cell).agg(F.count_if("home").alias("hosts"), F.count_if(~F.col("home")).alias("guests"))
    crowd = crowd.where(F.greatest("hosts", "guests") > block_rows).select(
        *cell, F.ceil(F.col("hosts") / block_rows).cast("int").alias("h"), F.ceil(F.col("guests") / block_rows).cast("int").alias("g")
    )
    h, g = (F.greatest(F.coalesce(c, F.lit(1)), F.lit(1)) for c in ("h", "g"))
    own = F.pmod(F.xxhash64("id"), F.when(F.col("home"), h).otherwise(g)).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("home"), g).otherwise(h) - 1)
    placed = rows.join(crowd, cell, "left").withColumn("own", own).withColumn("other", F.explode(others))
    block = F.when(F.col("home"), F.struct(F.col("own").alias("h"), F.col("other").alias("g"))).otherwise(
        F.struct(F.col("other").alias("h"), F.col("own").alias("g"))
    )
    return placed.select(*cell, block.alias("block"), "home", "id", "copies", "vector")


def near_duplicates(
    vectors: DataFrame, least_similarity: float = 0.93, target_recall: float = 0.9999, block_rows: int = 4096
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Needs ``vec_id``, ``embedding`` and ``label``. Two vectors are linked when their labels are equal
    and their cosine is at least ``least_similarity``. Vectors of other lengths never link, nor do
    those without a label, without length, or with null or non-finite parts. ``component_id`` is
    the smallest id reachable over links and ``kept`` marks the vector that has it. ``target_recall``
    is the wanted share of links at the least similarity, both for differences without a preferred
    direction and among the farthest links of QUERY_ROWS sampled vectors; closer pairs are found with
    a greater probability.
    """
    part = F.col("embedding")
    sound = F.forall(part, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(part, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("string"))
    valid = rows.where(sound & F.col("label").isNotNull())
    classes = written(valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes")

    groups = classes.groupBy("label", F.size("embedding").alias("size")).agg(F.count("*").alias("n"))
    sizes = {r["size"]: (r["n"], r["most"]) for r in groups.groupBy("size").agg(F.sum("n").alias("n"), F.max("n").alias("most")).collect()}
    main = max(sizes, key=lambda s: (sizes[s][0], s), default=0)
    half = main // 2
    # Along the normal of a border, a random difference of length r has the deviation r / sqrt(dimensions).
    reach = NormalDist().inv_cdf(target_recall) ** 2 * 2 * (1 - least_similarity) / max(main, 1)
    books = (np.zeros((1, half)), np.zeros((1, main - half)))
    if main > 1:
        draw = F.pmod(F.xxhash64("id"), F.lit(1_000_003))
        sample = classes.where((F.size("embedding") == main) & (draw / 1_000_003.0 < min(1.0, SAMPLE_ROWS / sizes[main][0])))
        sample = sample.select("label", "id", "embedding").orderBy(draw, "id").toArrow()
        if sample.num_rows:
            links = _farthest_links(classes, sample, main, least_similarity)
            points = _units(sample.column("embedding").combine_chunks(), main)
            books, reach = fit_grid(points, *links, sizes[main][1], reach, target_recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                table = pa.Table.from_batches([batch.slice(at, 2048)])
                length = np.array(table.column("size"))
                indexed = np.flatnonzero(length == main)
                cells, homes = [np.zeros(1, np.int64)] * table.num_rows, np.zeros(table.num_rows, np.int64)
                if len(indexed) and main > 1:
                    units = _units(table.column("vector").take(indexed).combine_chunks(), main)
                    near = border_distances(units[:, :half], books[0]), border_distances(units[:, half:], books[1])
                    for i, first, second in zip(indexed.tolist(), *near):
                        cells[i] = visited_cells(first, second, reach)
                    homes[indexed] = _nearest(units[:, :half], books[0]) * len(books[1]) + _nearest(units[:, half:], books[1])
                source = np.concatenate([np.arange(len(cells)), np.repeat(np.arange(len(cells)), [len(c) for c in cells])])
                out = table.take(source)
                out = out.append_column("cell", pa.array(np.concatenate([homes, *cells])))
                out = out.append_column("home", pa.array(np.arange(len(source)) < len(cells)))
                yield from out.combine_chunks().to_batches()

    named = classes.select("label", F.size("embedding").alias("size"), "id", "copies", F.col("embedding").alias("vector"))
    placed = named.mapInArrow(place, "label string, size int, id long, copies long, vector array<double>, cell long, home boolean")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        return _compare(table, key[1].as_py(), least_similarity)

    blocks = _in_blocks(placed, block_rows).groupBy("label", "size", "cell", "block")
    links = written(blocks.applyInArrow(compare, "id long, n long, root long"), "vector-links")
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(links.select("id", "root")).toDF("id", "component")
    found = classes.join(counts, "id", "left").join(groups, "id", "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(found, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
