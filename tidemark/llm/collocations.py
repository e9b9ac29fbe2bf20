"""Phrases whose words stand together far more often than chance would have it.

Every word is the head of one window: itself and the words that follow, up to the longest phrase length,
padded where its piece of text ends. Only these windows are counted. A rollup over their
columns then sums them up to ever shorter prefixes, and as every phrase is a prefix of the
windows that its first words head, this gives the counts of phrases of all lengths at once.

A phrase is never more frequent than any two neighbouring words in it. Windows are therefore cut where a
pair of neighbours is too rare for a candidate, which changes no count that is asked for and
leaves far fewer different windows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.bit_tables import in_filter, key_filter
from tidemark.llm.components import written
from tidemark.llm.word_keys import WordKeys, joined_keys

# Marks the end of a piece among the words; no UTF-8 text has this byte.
_END = b"\xff"
_ENDS_AS_LINES = bytes.maketrans(b".,;:!?\n\v\f\r", b"\n" * 10)
# The table of frequent pairs has 32 bits for each, and at most this many: beyond it, fewer windows are cut.
_MOST_BITS = 1 << 30
# Pairs and windows are counted in the worker until about this many have come together.
_HELD = 1 << 22


def pieces_of(text: bytes | None) -> list[bytes]:
    """Words in order, with a mark between pieces; A-Z become lower case."""
    return (text or b"").lower().translate(_ENDS_AS_LINES).replace(b"\n", b" " + _END + b" ").split()


def _pair_keys(words: list[bytes], lang: str, known: WordKeys) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all neighbours, and which of them lie in one piece."""
    keys = known.of(words)
    inside = keys != np.uint64(known[_END])
    return joined_keys(keys, 2) ^ np.uint64(xxhash.xxh64_intdigest(lang)), inside[:-1] & inside[1:]


def _frequent_pairs(texts: DataFrame, least: int) -> DataFrame:
    """Keys of neighbouring words that occur ``least`` times in a language; a few rarer ones may be among them."""

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["pair", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, size = WordKeys(), [], 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                keys, inside = _pair_keys(pieces_of(text.as_py()), lang, known)
                held.append(keys[inside])
                size += len(held[-1])
                if size >= _HELD:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    return texts.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("pair")


def window_sizes(linked: np.ndarray, most_words: int) -> np.ndarray:
    """Number of words in the window of each word; ``linked`` tells which go on to the next."""
    follows = np.concatenate([linked, np.zeros(most_words, bool)])
    size, on = np.ones(len(linked) + 1, np.int64), np.ones(len(linked) + 1, bool)
    for step in range(most_words - 1):
        on &= follows[step : step + len(on)]
        size += on
    return size


def _windows(texts: DataFrame, frequent: bytes, most_words: int) -> DataFrame:
    """``lang``, ``window`` (words with spaces between) and ``n``, partly counted."""

    def counted(held: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            columns = [pa.array([lang] * len(counts)), pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "window", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known, held = np.frombuffer(frequent, np.uint8), WordKeys(), {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                words = pieces_of(text.as_py())
                if not words:
                    continue
                keys, inside = _pair_keys(words, lang, known)
                sizes = window_sizes(inside & in_filter(keys, table), most_words)
                counts = held.setdefault(lang, Counter())
                counts.update(map(words.__getitem__, np.flatnonzero(sizes == 1).tolist()))
                longer = np.flatnonzero(sizes > 1)
                counts.update(b" ".join(words[i:j]) for i, j in zip(longer.tolist(), (longer + sizes[longer]).tolist()))
                counts.pop(_END, None)
                if sum(map(len, held.values())) >= _HELD // 4:
                    yield from counted(held)
                    held = {}
        yield from counted(held)

    rows = texts.mapInArrow(run, "lang string, window binary, n long")
    return rows.select("lang", F.col("window").cast("string").alias("window"), "n")


def phrase_counts(docs: DataFrame, least_count: int = 100, most_words: int = 5) -> DataFrame:
    """``lang``, ``words`` and ``n`` of all phrases with at least ``least_count`` occurrences.

    The row of a language without words holds the number of all its words.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    pairs = written(_frequent_pairs(texts, least_count), "frequent-pairs")
    bits = min(max(1 << (32 * pairs.count()).bit_length(), 1 << 10), _MOST_BITS)
    windows = _windows(texts, key_filter(pairs, bits), most_words).groupBy("lang", "window").agg(F.sum("n").alias("n"))
    places = [f"word_{i}" for i in range(most_words)]
    columns = windows.select("lang", *(F.get(F.split("window", " "), F.lit(i)).alias(c) for i, c in enumerate(places)), "n")
    sums = columns.rollup("lang", *places).agg(F.sum("n").alias("n"), F.bit_count(F.grouping_id()).alias("summed"))
    phrases = sums.select("lang", F.array_compact(F.array(*places)).alias("words"), "n", (F.lit(most_words) - F.col("summed")).alias("size"))
    # A prefix that reaches into the padding is no phrase.
    return phrases.where((F.size("words") == F.col("size")) & ((F.col("n") >= least_count) | (F.col("size") == 0))).drop("size")


def _absorbed(candidates: DataFrame) -> DataFrame:
    """For each phrase inside a longer candidate, the count of the most frequent such candidate."""
    longer = candidates.where(F.size("words") > 2).withColumn("size", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
    parts = longer.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
    part = F.slice("words", F.col("at"), F.col("size"))
    return parts.select("lang", part.alias("words"), "n").groupBy("lang", "words").agg(F.max("n").alias("around"))


def collocations(docs: DataFrame, least_count: int = 100, most_words: int = 5, absorbed_percent: int = 100, most_phrases: int = 2000) -> DataFrame:
    """The best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Needs ``text`` and ``lang``. Texts are cut in pieces at ``.,;:!?`` and line ends, and pieces in words at
    spaces and tabs; null texts are empty and a null language is ``und``. Repeated rows all count.
    Candidates have 2 to ``most_words`` words and occur at least ``least_count`` times. ``a`` is a phrase's
    count, ``l`` and ``r`` those of its parts at the cut with the lowest score (then the first),
    ``n`` the number of words, and the score 1000 a n / (l r), rounded down. A phrase is left out
    where ``absorbed_percent`` of its occurrences lie in one longer candidate.
    """
    phrases = written(phrase_counts(docs, least_count, most_words), "phrases")
    totals = phrases.where(F.size("words") == 0).select("lang", F.col("n").alias("total"))
    candidates = phrases.where(F.size("words") > 1)
    kept = candidates.join(_absorbed(candidates), ["lang", "words"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < absorbed_percent * F.col("n"))
    )
    cuts = kept.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.slice("words", 1, F.col("cut")), "right": F.slice("words", F.col("cut") + 1, F.size("words"))})
    cuts = cuts.join(phrases.select("lang", F.col("words").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(phrases.select("lang", F.col("words").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    cuts = cuts.join(totals, "lang")
    score = F.expr("(1000 * cast(a as decimal(17,0)) * cast(total as decimal(17,0))) div (cast(l as decimal(17,0)) * cast(r as decimal(17,0)))")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r", F.col("total").alias("n"))).alias("lowest")
    scored = cuts.groupBy("lang", "words", "a").agg(lowest).select("lang", F.array_join("words", " ").alias("phrase"), "a", "lowest.*")

    # The best of each share of a language first, so that no task sorts all phrases of a large one.
    best = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("share")
    few = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best))).where(F.col("rank") <= most_phrases)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= most_phrases).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
