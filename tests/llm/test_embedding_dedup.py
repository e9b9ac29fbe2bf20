import numpy as np
import pytest

from tests.llm.test_simhash import smallest_reachable
from tidemark.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, id int"


def brute_force(rows, least):
    unit = {}
    for i, v, label, _ in rows:
        sound = v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)
        unit[i] = np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) if sound else None
    label = {r[0]: r[2] for r in rows}
    close = lambda a, b: unit[a] is not None and unit[b] is not None and label[a] == label[b] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= least
    links = [(a, b) for a in unit for b in unit if a < b and close(a, b)]
    roots = smallest_reachable(list(unit), links)
    return {i: (sum(i in p for p in links), roots[i]) for i in unit}, links


@pytest.mark.parametrize("block_rows", [4096, 20])
def test_links_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 8)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 16))
    near = base[rng.integers(0, 12, 250)] + rng.normal(size=(250, 16)) * 0.25
    vectors = np.concatenate([base, near, base[:40], base[:10] * 3]).astype(np.float32)
    rows = [(7 * i + 1, v.tolist(), int(i % 3), 0) for i, v in enumerate(vectors)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 16, [nan] + [1.0] * 15, [inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0], [2.0], [-1.0], [1.0] * 15, [2.0] * 15]
    rows += [(10_000 + i, v, 1, 0) for i, v in enumerate(odd)] + [(20_000, rows[0][1], None, 0), (20_001, rows[0][1], None, 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(table, block_rows=block_rows).collect()}
    wanted, links = brute_force(rows, 0.93)
    assert len(links) > 300 and len(got) == len(rows)
    missed = sum(wanted[i][0] - got[i][0] for i in wanted)
    assert all(got[i][0] <= wanted[i][0] for i in wanted) and missed <= 0.01 * 2 * len(links)
    if not missed:
        assert got == wanted


def test_empty_table(spark):
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_cells_come_nearest_first():
    rng = np.random.default_rng(0)
    first, second = rng.random(7), rng.random(9)
    cells = embedding_dedup.visited_cells(first, second, 0.8)
    sums = (first[:, None] + second).ravel()
    assert sorted(cells) == np.flatnonzero(sums <= 0.8).tolist() and (np.diff(sums[cells]) >= 0).all()


def test_differences_in_few_directions(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 0.5)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(400, 32))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    change = np.zeros((400, 32))
    change[:, :4] = rng.normal(size=(400, 4))
    change *= 0.35 / np.linalg.norm(change, axis=1, keepdims=True)
    rows = [(i, v.tolist(), 1, 0) for i, v in enumerate(np.concatenate([base, base + change]).astype(np.float32))]
    wanted, links = brute_force(rows, 0.93)
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(links) > 200 and sum(got.values()) >= 0.98 * 2 * len(links)
    assert all(got[i] <= wanted[i][0] for i in got)


def test_grid_fits_table_and_links():
    rng = np.random.default_rng(6)
    points = rng.normal(size=(3000, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    links = points[:300] + np.eye(8)[0] * rng.normal(size=(300, 1)) * 0.2
    n_words = []
    for n_rows in (100, 100_000, 10_000_000):
        books, reach = embedding_dedup.fit_grid(points, points[:300], links, n_rows, 0.001, 0.99)
        assert (embedding_dedup.needed_reach(points[:300], links, books) <= reach).mean() >= 0.99
        n_words.append(len(books[0]))
    assert n_words == sorted(n_words) and n_words[0] <= 2 and n_words[2] > 4
