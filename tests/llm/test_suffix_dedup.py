import random

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, random_texts
from tidemark.llm import suffix_dedup


def brute_force(texts, length):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        cut = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - length + 1):
            string = data[at : at + length]
            cut[at : at + length] |= string in seen
            seen.add(string)
        starts = int((np.diff(cut.astype(int), prepend=0) == 1).sum())
        out.append((len(data), int(cut.sum()), starts, bytes(b for b, c in zip(data, cut) if not c)))
    return out


def test_suffix_order_and_common_prefixes():
    rng = np.random.default_rng(1)
    for letters, n in ((1, 50), (2, 300), (4, 500), (200, 400)):
        text = rng.integers(0, letters, n).astype(np.int16)
        got = suffix_dedup.suffix_array(text, n)
        suffixes = sorted(range(n), key=lambda i: text[i:].tolist())
        assert got.tolist() == suffixes
        shared = suffix_dedup.common_prefixes(text, got, 20)
        for a, b in zip(got, got[1:]):
            wanted = next((k for k in range(20) if b + k >= n or a + k >= n or text[a + k] != text[b + k]), 20)
            assert shared[b] == wanted


def test_cuts_equal_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    base = random_texts(60, 120, seed=3)
    texts = [*base, *base[:10], *ODD_TEXTS, "ab" * 400, "x" * 99, "x" * 100, "x" * 101]
    for _ in range(60):  # edited copies, and passages that several texts share
        words = " ".join(rng.choices(base, k=3)).split(" ")
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "new"
        texts.append(" ".join(words[rng.randrange(20) :]))
    rng.shuffle(texts)
    wanted = brute_force(texts, 100)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for parts, shard, segment in ((1, 4 << 20, 1 << 20), (5, 3000, 700)):
        monkeypatch.setattr(suffix_dedup, "_SHARD_BYTES", shard)
        monkeypatch.setattr(suffix_dedup, "_SEGMENT", segment)
        got = [tuple(r)[1:] for r in suffix_dedup.remove_repeats(docs.repartition(parts)).orderBy("doc_id").collect()]
        assert [(a, b, c, bytes(d)) for a, b, c, d in got] == wanted
    assert sum(0 < b < a for a, b, _, _ in wanted) > 40


@pytest.mark.parametrize("sample", [0.01, 1.0])
def test_a_line_in_most_documents_makes_no_large_shard(spark, monkeypatch, sample):
    whole = suffix_dedup.repeated_starts

    def bounded(texts, order, length):
        assert len(texts) <= 60
        return whole(texts, order, length)

    monkeypatch.setattr(suffix_dedup, "repeated_starts", bounded)
    monkeypatch.setattr(suffix_dedup, "_SHARD_BYTES", 3000)
    monkeypatch.setattr(suffix_dedup, "_MOST_PLACES", 20, raising=False)
    monkeypatch.setattr(suffix_dedup, "_SAMPLE", sample)
    line = random_texts(1, 400, seed=6)[0][:150]
    around = random_texts(300, 30, seed=7)
    texts = [f"{a[-40:]}{line}{b[:40]}" for a, b in zip(around, [*around[150:], *around[:150]])] + [a[-3:] + line for a in around[:50]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = [tuple(r)[1:] for r in suffix_dedup.remove_repeats(docs).orderBy("doc_id").collect()]
    assert [(a, b, c, bytes(d)) for a, b, c, d in got] == brute_force(texts, 100)


def test_empty_table(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_without_id_come_last(spark):
    passage, other = random_texts(2, 400, seed=9)
    passage, other = passage[:300], other[:250]
    rows = [(None, passage), (4, "x" + passage), (None, other), (None, other), (None, None)]
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    size = lambda text: len(text.encode())
    wanted = [(None, size(passage), size(passage)), (4, size(passage) + 1, 0), (None, size(other), 0), (None, size(other), 0), (None, 0, 0)]
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed) for r in got), key=str) == sorted(wanted, key=str)
