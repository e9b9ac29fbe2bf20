import re

import pytest

from tests.llm.rows import ODD_TEXTS, random_texts
from tidemark.llm import decontaminate


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(texts, items, size):
    out = []
    for text in texts:
        own, hit, names = words(text), set(), set()
        for item, passage in items:
            wanted = words(passage)
            n = min(size, len(wanted))
            for i in range(len(wanted) - n + 1 if n else 0):
                for at in range(len(own) - n + 1):
                    if own[at : at + n] == wanted[i : i + n]:
                        hit |= set(range(at, at + n))
                        names.add(str(item))
        out.append((len(own), len(hit), sorted(names)))
    return out


@pytest.mark.parametrize("size", [1, 4, 10])
def test_hits_equal_brute_force(spark, size):
    base = random_texts(40, 80)
    items = [(i, t) for i, t in enumerate(base[:12])] + [(50, "one"), (51, "Two, WORDS!"), (52, None), (53, " - "), (54, base[3]), (55, "x x x x")]
    texts = base[8:] + [f"{base[20]} {base[i]}; {base[i][: len(base[i]) // 2]} {base[21]}" for i in range(8)] + ODD_TEXTS
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string"), size)
    wanted = brute_force(texts, items, size)
    assert [(r.n_words, r.n_hit, r["items"]) for r in got.orderBy("doc_id").collect()] == wanted
    assert sum(n > 0 for _, n, _ in wanted) > 10


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some text"), (1, "some text")], "doc_id long, text string")
    assert [tuple(r) for r in decontaminate.contamination(docs, none).collect()] == [(1, 2, 0, [])] * 2
    item = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert decontaminate.contamination(none.toDF("doc_id", "text"), item).count() == 0
    assert [r.n_hit for r in decontaminate.contamination(docs, item).collect()] == [2, 2]


def test_documents_without_id(spark):
    docs = spark.createDataFrame([(None, "one two three four"), (None, "two three"), (None, None), (3, "two three")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "two three"), (None, "four")], "item_id string, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in decontaminate.contamination(docs, items).collect())
    assert got == [(0, 0, 0, []), (0, 2, 2, ["a"]), (0, 4, 3, ["a"]), (3, 2, 2, ["a"])]
