"""Removal of benchmark passages from training documents.

A benchmark item is a set of windows of consecutive words. A document that holds a
window holds all of its shingles, so it is enough to look for one: the shingle that
is rarest in the corpus. Documents are joined with windows on that shingle alone;
candidates whose window would start before the text or end after it are dropped, and
the rest are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bit_tables import in_filter, key_filter
from tidemark.llm.components import written
from tidemark.llm.word_keys import WordKeys, joined_keys, words_of

SHINGLE_WORDS = 3
# The filter of benchmark shingles sent to every task has this many bits, whatever the benchmark's size.
FILTER_BITS = 1 << 24


def _windows(items: DataFrame, window_words: int) -> DataFrame:
    """``item_id``, ``window`` (words), and ``shingles`` (keys in window order)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordKeys()
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                words = words_of(text)
                if not words:
                    continue
                size = min(window_words, len(words))
                width = min(SHINGLE_WORDS, size)
                keys = joined_keys(known.of(words), width).view(np.int64)
                texts = [w.decode("utf-8", "replace") for w in words]
                for at in range(0, len(words) - size + 1, 4096):
                    starts = range(at, min(at + 4096, len(words) - size + 1))
                    yield pa.RecordBatch.from_pydict(
                        {
                            "item_id": [item] * len(starts),
                            "window": [texts[s : s + size] for s in starts],
                            "shingles": [keys[s : s + size - width + 1].tolist() for s in starts],
                        },
                        schema=schema,
                    )

    schema = pa.schema([("item_id", pa.string()), ("window", pa.list_(pa.string())), ("shingles", pa.list_(pa.int64()))])
    chosen = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    return chosen.mapInArrow(run, "item_id string, window array<string>, shingles array<long>")


def _shingles_seen(docs: DataFrame, wanted: bytes, widths: list[int], context: int | None = None) -> DataFrame:
    """Occurrences of filtered shingles in each document.

    Without ``context``: ``shingle`` and ``n``, its count in a batch of documents. Else one row
    per document: ``doc_id``, ``part`` (key of the text), ``n_words`` and ``found``, where each
    occurrence carries up to ``context`` words before and after the shingle's first word.
    """
    found_type = pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("before", pa.int32()), ("words", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(wanted, np.uint8)
        known = WordKeys()
        for batch in batches:
            all_keys, found, n_words, parts = [], [], [], []
            for text in batch.column(1).cast(pa.binary()):
                words = words_of(text.as_py())
                own = known.of(words)
                hits = []
                for width in widths:
                    keys = joined_keys(own, width)
                    at = np.flatnonzero(in_filter(keys, table))
                    if context is None:
                        all_keys.append(keys[at])
                        continue
                    for key, i in zip(keys[at].view(np.int64).tolist(), at.tolist()):
                        first = max(0, i - context)
                        near = [w.decode("utf-8", "replace") for w in words[first : i + context + 1]]
                        hits.append({"shingle": key, "at": i, "before": i - first, "words": near})
                found.append(hits)
                n_words.append(len(words))
                parts.append(int(np.bitwise_xor.reduce(own * np.arange(1, 2 * len(own), 2, dtype=np.uint64), initial=np.uint64(0)).view(np.int64)))
            if context is not None:
                columns = [batch.column(0), pa.array(parts, pa.int64()), pa.array(n_words, pa.int64()), pa.array(found, pa.list_(found_type))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "n_words", "found"])
            elif all_keys:
                keys, n = np.unique(np.concatenate(all_keys), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n, pa.int64())], ["shingle", "n"])

    schema = (
        "doc_id long, part long, n_words long, found array<struct<shingle:long,at:int,before:int,words:array<string>>>"
        if context is not None
        else "shingle long, n long"
    )
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def contamination(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    ``items`` has ``item_id`` and ``text``. A passage is ``window_words`` consecutive words of
    an item, or the whole item where it is shorter. Returns one row per row of ``docs``:
    ``doc_id``, ``n_words``, ``n_hit`` and ``items`` (sorted distinct ids as strings). Texts
    without words, null ones included, and items without words match nothing. Empty
    tables are allowed on either side, and other columns are ignored. Documents without
    an id are judged like all others.
    """
    windows = written(_windows(items, window_words), "benchmark-windows")
    texts = windows.groupBy("window").agg(F.first("shingles").alias("shingles"))
    tokens = texts.select("window", F.posexplode("shingles").alias("offset", "shingle"))
    widths = [r[0] for r in texts.select(F.least(F.size("window"), F.lit(SHINGLE_WORDS))).distinct().collect()]
    counts = _shingles_seen(docs, key_filter(tokens.select("shingle"), FILTER_BITS), widths).groupBy("shingle").agg(F.sum("n").alias("n"))
    ranked = tokens.join(counts, "shingle", "left").fillna(0, ["n"])
    rarest = F.min(F.struct("n", "shingle", "offset"))
    prefixes = written(ranked.groupBy("window").agg(rarest.alias("r")).where("r.n > 0").select("window", "r.shingle", "r.offset"), "benchmark-prefixes")

    seen = written(_shingles_seen(docs, key_filter(prefixes.select("shingle"), FILTER_BITS), widths, window_words - 1), "benchmark-candidates")
    found = seen.select("doc_id", "part", "n_words", F.inline("found"))
    size, start = F.size("window"), F.col("at") - F.col("offset")
    bounded = (start >= 0) & (start + size <= F.col("n_words"))
    same = F.slice("words", F.greatest(F.col("before") - F.col("offset") + 1, F.lit(1)), size) == F.col("window")
    hits = found.join(prefixes, "shingle").where(bounded & same)
    hits = hits.select("doc_id", "part", "window", start.alias("start"), (start + size).alias("end")).distinct()

    spans = hits.groupBy("doc_id", "part").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["to"]), F.lit(0))).alias("n"),
            F.greatest(a["to"], s["end"]).alias("to"),
        ),
    )["n"]
    named = hits.select("doc_id", "part", "window").distinct().join(windows.select("window", "item_id"), "window")
    named = named.groupBy(F.col("doc_id").alias("d"), F.col("part").alias("p")).agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    own = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("part") == F.col("p"))
    dirty = spans.select("doc_id", "part", covered.cast("long").alias("n_hit")).join(named, own).select("d", "p", "n_hit", "items")
    return seen.select("doc_id", "part", "n_words").join(dirty, own, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
