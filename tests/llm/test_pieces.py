import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tests.llm.rows import ODD_TEXTS, random_texts
from tidemark.llm import pieces, token_counts

TEXTS = [*ODD_TEXTS, *random_texts(60), "a  b   c    d      梦  梦", "\n\n  x\n y \n", "<s> <0x41> <unk>", " " * 40 + "x", "         ", "don't HTTPServer 12345 …"]


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def model_file(request, tmp_path_factory):
    """The public vocabulary as it is, and read as a unigram model with the same scores."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    if request.param == "bpe":
        return path
    with open(path, "rb") as file:
        spec = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    spec.trainer_spec.model_type = 1
    changed = tmp_path_factory.mktemp("model") / "unigram.model"
    changed.write_bytes(spec.SerializeToString())
    return str(changed)


def test_ids_counts_and_round_trip_equal_the_library(spark, model_file):
    model, library = pieces.load_model(model_file), SentencePieceProcessor(model_file=model_file)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(2)
    ids = docs.withColumn("ids", pieces.encode(F.col("text"), model))
    got = ids.select("doc_id", "ids", pieces.decode(F.col("ids"), model).alias("back"), token_counts.count_pieces(F.col("text"), model).alias("n"))
    for row in got.collect():
        text = TEXTS[row.doc_id] or ""
        wanted = library.encode(text)
        assert row.ids == wanted and row.n == len(wanted), text[:40]
        assert row.back == text.replace(pieces.SPACE, " ")
    checked = docs.select("doc_id", pieces.encode_checked(F.col("text"), model).alias("found")).collect()
    assert all(r.found.round_trip and r.found.piece_ids == library.encode(TEXTS[r.doc_id] or "") for r in checked)


def test_long_runs_and_lengths_that_few_words_share(model_file):
    model, library = pieces.load_model(model_file), SentencePieceProcessor(model_file=model_file)
    long = "日本語テキスト東京大阪" * 300 + "ünïcödé" * 200
    alone = pieces.Encoder(model).encode([long, "aaaa aaa aa a", None])
    assert [ids.tolist() for ids in alone] == [library.encode(long), library.encode("aaaa aaa aa a"), []]


def test_neighbours_that_merge():
    model = pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    names = sorted(n for n in model.ids if pieces.SPACE not in n and len(n) > 1)[::40]
    lefts, rights = names[: len(names) // 2], names[len(names) // 2 :]
    ids = lambda texts: np.array([model.ids[t] for t in texts])
    got = model.merges.all_apart(ids(lefts), ids(rights[: len(lefts)]))
    # Behind a line end, which is no piece, the library merges the characters as they are.
    want = [library.encode_as_pieces("\n" + a + b)[-2:] == [a, b] for a, b in zip(lefts, rights)]
    assert got.tolist() == want and not all(want)
