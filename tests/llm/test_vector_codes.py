import math
import random

import numpy as np

from tidemark.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def brute_force(rows, n_parts, n_entries, rounds):
    kept = sorted((i, label, [math.floor(1024 * x) for x in v]) for i, v, label, _ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][2]) // n_parts
    part = lambda v, p: v[p * width : (p + 1) * width]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, p: min((distance(part(v, p), e), k) for k, e in enumerate(books[p]))
    books = [[part(v, p) for _, _, v in kept[:n_entries]] for p in range(n_parts)]
    for _ in range(rounds):
        groups = [[[] for _ in book] for book in books]
        for _, _, v in kept:
            for p in range(n_parts):
                groups[p][nearest(v, p)[1]].append(part(v, p))
        books = [[[sum(c) // len(g) for c in zip(*g)] if g else e for g, e in zip(own, book)] for own, book in zip(groups, books)]
    found = [(i, label, [nearest(v, p) for p in range(n_parts)]) for i, label, v in kept]
    return [(i, label and str(label), [k for _, k in best], sum(d for d, _ in best)) for i, label, best in found], books


def made_up_vectors():
    rng = random.Random(3)
    centres = [[rng.uniform(-0.5, 0.5) for _ in range(8)] for _ in range(6)]
    rows = [(i, [float(np.float32(x + rng.gauss(0, 0.05))) for x in rng.choice(centres)], rng.choice([1, 2, None]), "x") for i in range(-5, 140)]
    rows += [(200 + i, rows[i][1], 1, None) for i in range(20)]
    return rows + [(-90, None, 1, ""), (-80, [0.5, None] * 4, 1, ""), (-70, [math.nan] * 8, 1, ""), (-60, [math.inf] + [0.0] * 7, 1, ""), (-50, [0.0] * 8, None, "")]


def test_equals_plain_arithmetic(spark):
    rows = made_up_vectors()
    coded, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(5), 4, 16, 4)
    expected, entries = brute_force(rows, 4, 16, 4)
    assert books.tolist() == entries
    assert sorted((r.vec_id, r.label, r.codes, r.error) for r in coded.collect()) == expected
    by_label = {label: sum(e for _, own, _, e in expected if own == label) for label in ("1", "2", None)}
    found = vector_codes.with_label_error(coded).collect()
    assert len(found) == len(expected) and all(r.label_error == by_label[r.label] for r in found)


def test_other_lengths_and_large_components(spark):
    rows = [(1, [1.0, 2.0, 3.0, 4.0], 1, ""), (2, [1.0], 1, ""), (3, [], 1, ""), (4, [3e38, -3e38, 0.0, 0.0], 1, ""), (1, [1.0, 2.0, 3.0, 4.0], 1, "")]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA))
    found = {(r.vec_id, r.codes and tuple(r.codes), r.error) for r in coded.collect()}
    assert found == {(1, (0, 0, 0, 0), 0), (2, None, None), (3, None, None), (4, (2, 2, 2, 2), 0)} and books.shape == (4, 3, 1)
    coded, books = vector_codes.compress(spark.createDataFrame(rows[1:2], SCHEMA))
    assert [r.codes for r in coded.collect()] == [None]


def test_no_rows(spark):
    coded, books = vector_codes.compress(spark.createDataFrame([(1, None, None, None)], SCHEMA))
    assert vector_codes.with_label_error(coded).count() == 0 and books.size == 0
