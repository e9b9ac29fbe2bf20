import random
import zlib

from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, random_texts
from tidemark.llm import toxicity


def test_held_out_texts_are_told_apart(spark):
    # Made-up texts: toxic ones hold one of two marker words, or a pair of words that are harmless apart.
    rng = random.Random(4)
    rows = []
    for i, text in enumerate(random_texts(900, 80, seed=9)):
        toxic = i % 4 == 0
        mark = rng.choice(["Blarg", "ZNORT", "merry fiends"]) if toxic else rng.choice(["merry", "fiends", ""])
        words = text.split(" ")
        at = rng.randrange(len(words) + 1)
        rows.append((i, " ".join([*words[:at], mark, *words[at:]]), int(toxic)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(10_000 + i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    known = [(i, y) for i, _, y in rows if zlib.crc32(str(i).encode()) % 5] + [(3, None), (99_999, 1)]
    model = toxicity.fit(docs, spark.createDataFrame(known, "doc_id long, toxic int"))
    assert 0 < len(model.index) < 2000
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.text_score(F.col("text"), model).alias("score")).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(rows) + len(ODD_TEXTS)
    held = [(scores[i] >= 0.5) == bool(y) for i, _, y in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert sum(held) / len(held) > 0.9


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity.text_score(F.col("text"), model)).first()[0] == 0.5
