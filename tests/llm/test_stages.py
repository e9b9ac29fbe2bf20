import pytest

import corpus_pipeline
from tests.llm.rows import random_texts
from tidemark.llm import stages

DOCS = "doc_id long, text string, n_chars int"


@pytest.fixture
def tables(spark, tmp_path):
    """Writes the side tables of the stages; those not given are empty."""

    def write(labels=(), benchmark=(), documents=()):
        spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        spark.createDataFrame(list(benchmark), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        spark.createDataFrame(list(documents), DOCS).write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)

    return write


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None if t is None else len(t)) for i, t in enumerate(texts)], DOCS)


def ids(docs):
    return sorted(r.doc_id for r in docs.collect())


@pytest.mark.parametrize("labels", [[], [(99, 1, 1), (98, 1, 0)], [(0, 1, None)], [(i, 1, 1) for i in range(9)], [(0, 1, 1), (1, 1, 0)]])
def test_without_usable_labels_no_document_is_toxic(spark, tables, labels):
    docs = documents(spark, [None, "", *random_texts(7)])
    assert ids(stages.drop_toxic(spark, docs.union(docs), tables(labels))) == sorted([*range(9)] * 2)


def test_toxic_documents_are_dropped(spark, tables):
    # Made-up texts: the toxic ones hold a marker word.
    texts = [t + " blarg" * (i % 3 == 0) for i, t in enumerate(random_texts(300))]
    kept = ids(stages.drop_toxic(spark, documents(spark, texts), tables([(i, 1, int(i % 3 == 0)) for i in range(300)])))
    assert len(set(kept) ^ {i for i in range(300) if i % 3}) < 15


def test_one_of_near_copies_is_kept(spark, tables):
    text, other = random_texts(2, 80, seed=5)
    docs = documents(spark, [None, text + " one two three four", other + " five six seven eight", text + " one two three four"])
    folder = tables()
    assert ids(stages.keep_one_of_near_copies(spark, docs, folder)) == [0, 1, 2]
    assert ids(stages.keep_one_of_near_copies(spark, docs.limit(0), folder)) == []


def test_benchmark_passages_are_dropped(spark, tables):
    passage = "one two three four five six seven eight nine ten"
    docs = documents(spark, [None, f"so {passage} so", "one two three", f"so {passage} so"])
    assert ids(stages.drop_benchmark_passages(spark, docs, tables(benchmark=[(1, passage), (2, None), (1, passage)]))) == [0, 2]


def test_secrets_are_redacted(spark, tables):
    # The password is made up for the test.
    docs = documents(spark, [None, "", "password=hunter2hunter2 x", "password=hunter2hunter2 x"])
    rows = stages.redact_secrets(spark, docs, tables()).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == [(None, None), ("", 0), ("[secret] x", 10), ("[secret] x", 10)]


def test_whole_pipeline_without_labels_and_benchmark(spark, tables):
    texts = [None, *random_texts(5), *random_texts(5)]
    rows = [(i, t, None if t is None else len(t)) for i, t in enumerate(texts)]
    found = corpus_pipeline.run(spark, tables(documents=rows)).collect()
    assert {r.doc_id for r in found if r.n_pieces > 0} == {1, 2, 3, 4, 5}
