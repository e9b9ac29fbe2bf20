import random

import xxhash

from tests.llm.rows import ODD_TEXTS, random_texts, with_copies
from tidemark.llm import simhash
from tidemark.llm.components import connected_components


def plain_fingerprint(text):
    words, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\x0b\x0c\r":
            if word:
                words.append(word)
            word = ""
        else:
            word += chr(ord(c) + 32) if "A" <= c <= "Z" else c
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_groups_equal_brute_force(spark):
    texts = with_copies(random_texts(120, 200)) + ODD_TEXTS
    docs = spark.createDataFrame([(i * 7, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bits string")
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i * 7: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {k: r.fingerprint for k, r in rows.items()} == {k: f"{v:016x}" for k, v in prints.items()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert len(links) > 20
    assert {k: r.component_id for k, r in rows.items()} == smallest_reachable(prints, links)


def test_grid_join_finds_every_pair_within_the_distance(spark):
    rng = random.Random(5)
    values = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(60):
        value = rng.getrandbits(64)
        for flips in range(7):
            for bit in rng.sample(range(64), flips):
                value ^= 1 << bit
            values.add(value)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    table = spark.createDataFrame([(signed(v),) for v in values], "bits long")
    for distance in (0, 3, 4, 5):
        found = {tuple(sorted(r)) for r in simhash.fingerprint_links(table, distance).collect()}
        wanted = {tuple(sorted((signed(a), signed(b)))) for a in values for b in values if a < b and (a ^ b).bit_count() <= distance}
        assert found == wanted


def test_empty_tables_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).count() == 0
    twice = spark.createDataFrame([(3, "same text here"), (3, "same text here"), (1, "same text here")], "doc_id long, text string")
    assert [r.component_id for r in simhash.near_duplicates(twice).collect()] == [1, 1, 1]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, n) for n in range(200, 260)] + [(5, 5), (9, 8), (8, 9), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{n: 7 for n in [7, *range(200, 260)]}, 8: 8, 9: 8}
