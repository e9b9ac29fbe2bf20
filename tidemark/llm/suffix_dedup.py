"""Removal of passages that repeat earlier text, by suffix arrays over the text around shared anchors.

A string of ``length`` bytes is found twice only if both places pick the same anchor, the
``_GRAM``-byte substring of least hash inside the string. Places are therefore grouped by anchor, and
each group is a shard of its own, complete for all strings that pick its anchor. A place covers all strings
that pick the same anchor there. Where several places read alike, the first stands for them and the others
repeat it; what is left, places that share an anchor but differ somewhere, goes through a suffix
array, which shows the strings they still have in common. An anchor with very many such places, as in a
line that stands in a large part of all documents, would make a shard without bound: its strings are grouped
one by one instead, by their hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import written

_GRAM = 32
_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 20
# Documents without an id come after all others, at numbers from here on.
_UNNAMED = 1 << 62
_SHARD_BYTES = 4 << 20
# An anchor with more unlike places than this is no shard of its own.
_MOST_PLACES = 1 << 14
# Such anchors are looked for in this share of all documents, so that their places can be spread over many tasks. The
# list is at most this long; what it leaves out is still found, by a count in one task.
_SAMPLE = 0.01
_MOST_CROWDED = 10_000
# Bytes, and 0 for the end of a text.
_LETTERS = 257


# ---- anchors


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(32))


class Anchors:
    """Finds the places of a text: runs of string starts that pick the same anchor."""

    def __init__(self, length: int):
        if length < _GRAM:
            raise ValueError(f"length must be at least {_GRAM}")
        self.length = length
        n = _SEGMENT + length + 1
        self.up, self.down = np.ones(n, np.uint64), np.ones(n, np.uint64)
        self.up[1:], self.down[1:] = _BASE, pow(_BASE, -1, 1 << 64)
        self.up, self.down = np.cumprod(self.up), np.cumprod(self.down)

    def places(self, text: bytes) -> np.ndarray:
        """Rows of (anchor key, key of the bytes covered, first start, number of starts)."""
        step = _SEGMENT
        parts = [self._segment(text[at : at + step + self.length - 1], at) for at in range(0, len(text) - self.length + 1, step)]
        return np.concatenate(parts) if parts else np.zeros((0, 4), np.uint64)

    def _segment(self, text: bytes, offset: int) -> np.ndarray:
        data = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
        n, width = len(data), self.length - _GRAM + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(data * self.up[:n], out=sums[1:])
        grams = _mixed((sums[_GRAM:] - sums[:-_GRAM]) * self.down[: n - _GRAM + 1])
        # Least hash of each window of grams: from the running minima of fixed blocks, seen from both sides.
        ranked = (grams >> np.uint64(21) << np.uint64(21)) | np.arange(len(grams), dtype=np.uint64)
        blocks = -(-len(ranked) // width)
        padded = np.full(blocks * width, np.iinfo(np.uint64).max)
        padded[: len(ranked)] = ranked
        padded = padded.reshape(blocks, width)
        ahead = np.minimum.accumulate(padded, axis=1).ravel()
        behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = n - self.length + 1
        anchor = (np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts]) & np.uint64((1 << 21) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        count = np.diff(first, append=starts)
        end = first + count + self.length - 1
        cover = _mixed((sums[end] - sums[first]) * self.down[first] + (anchor[first] - first).astype(np.uint64) * np.uint64(0x94D049BB133111EB) + count.astype(np.uint64))
        return np.stack([grams[anchor[first]], cover, (first + offset).astype(np.uint64), count.astype(np.uint64)], axis=1)


# ---- suffix arrays


def _by_letter(letters: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Positions of each letter, in order."""
    order = np.argsort(letters, kind="stable")
    counts = np.bincount(letters, minlength=_LETTERS)
    kinds = np.flatnonzero(counts)
    ends = np.cumsum(counts[kinds]).tolist()
    return [(k, order[a:b]) for k, a, b in zip(kinds.tolist(), [0, *ends], ends)]


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, induced from the leftmost smaller ones in order.

    A suffix is smaller when it comes before its successor. The buckets of all letters are worked off
    in turn, first upwards for the larger suffixes and then downwards for the smaller. What a
    bucket induces in itself, by repeated letters, joins its own queue.
    """

    def spread(found: np.ndarray, queues: list[list[np.ndarray]], wanted: bool) -> None:
        before = found[found > 0] - 1
        before = before[smaller[before] == wanted]
        for letter, at in _by_letter(text[before]):
            queues[letter].append(before[at])

    def work_off(letter: int, queues: list[list[np.ndarray]], wanted: bool) -> np.ndarray:
        queue, done = queues[letter], 0
        while done < len(queue):
            found, done = np.concatenate(queue[done:]), len(queue)
            spread(found, queues, wanted)
        return np.concatenate([*queue, np.zeros(0, np.int64)])

    seeded = dict(_by_letter(text[seeds]))
    up: list[list[np.ndarray]] = [[] for _ in range(_LETTERS)]
    up[int(text[-1])].append(np.array([len(text) - 1]))
    larger = []
    for letter in range(_LETTERS):
        larger.append(work_off(letter, up, False))
        if letter in seeded:
            spread(seeds[seeded[letter]], up, False)
    down: list[list[np.ndarray]] = [[] for _ in range(_LETTERS)]
    out = []
    for letter in reversed(range(_LETTERS)):
        out.append(work_off(letter, down, True))
        out.append(larger[letter][::-1])
        spread(out[-1], down, True)
    return np.concatenate(out)[::-1]


def _sort_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of a string of names by their first ``depth`` names; each round doubles the depth sorted."""
    rank, sorted_depth = names, 1
    while True:
        ahead = np.zeros(len(rank), np.int64)
        ahead[: max(len(rank) - sorted_depth, 0)] = rank[sorted_depth:] + 1
        pairs = rank * (len(rank) + 2) + ahead
        order = np.argsort(pairs, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(np.diff(pairs[order], prepend=pairs[order[:1]]) != 0)
        sorted_depth *= 2
        if sorted_depth >= depth or rank[order[-1]] == len(order) - 1:
            return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` (letters below _LETTERS) in the order of at least their first ``depth`` letters."""
    if len(text) < 2:
        return np.arange(len(text))
    step = np.sign(np.diff(text.astype(np.int16)))
    changes = np.where(step != 0, np.arange(len(step)), len(step))
    next_change = np.minimum.accumulate(changes[::-1])[::-1]
    smaller = np.append(np.append(step, -1)[next_change] > 0, False)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(leftmost):
        return _induce(text, smaller, leftmost)
    place = np.full(len(text), -1)
    place[leftmost] = np.arange(len(leftmost))
    order = place[_induce(text, smaller, leftmost)]
    order = order[order >= 0]  # sorted by the letters up to the next leftmost smaller suffix
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * np.cumprod(np.full(len(text), _BASE, np.uint64)), out=sums[1:])
    ends = np.append(leftmost[1:], len(text) - 1) + 1
    scale = np.cumprod(np.full(len(text), pow(_BASE, -1, 1 << 64), np.uint64))
    keys = _mixed((sums[ends] - sums[leftmost]) * scale[leftmost] + (ends - leftmost).astype(np.uint64))[order]
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
    if names[order[-1]] < len(order) - 1:
        order = _sort_names(names, depth // 2 + 2)
    return _induce(text, smaller, leftmost[order])


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, most: int) -> np.ndarray:
    """For each position of ``text``, the length it shares with the suffix before it in order, up to ``most``."""
    before = np.full(len(text), -1)
    before[suffixes[1:]] = suffixes[:-1]
    shared = np.zeros(len(text), np.int64)
    # Four letters are compared at a time; behind the text no two positions are alike.
    padded = np.concatenate([text.astype(np.uint64), np.arange(most + 8, dtype=np.uint64) + np.uint64(_LETTERS)])
    words = padded[:-3].copy()
    for i in (1, 2, 3):
        words |= padded[i : len(words) + i] << np.uint64(16 * i)
    here = np.flatnonzero(before >= 0)
    for depth in range(0, most, 4):
        unlike = words[here + depth] ^ words[before[here] + depth]
        ended = unlike != 0
        rest = unlike[ended]
        shared[here[ended]] = depth + np.bitwise_count((rest & (~rest + np.uint64(1))) - np.uint64(1)) // 16
        here = here[~ended]
        if not len(here):
            break
    shared[here] = most
    return np.minimum(shared, most)


def repeated_starts(texts: list[bytes], order: np.ndarray, length: int) -> list[np.ndarray]:
    """Starts of the strings of ``length`` bytes in each text that also start earlier.

    ``order`` has two columns, document and start, that rank the texts' places in the corpus.
    """
    sizes = np.array([len(t) for t in texts])
    text = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16) + 1
    ends = np.cumsum(sizes + 1) - 1
    text[ends] = 0
    suffixes = suffix_array(text, length)
    shared = common_prefixes(text, suffixes, length)
    source = np.repeat(np.arange(len(texts)), sizes + 1)
    inside = np.arange(len(text)) - (ends - sizes)[source]
    whole = ends[source] - np.arange(len(text)) >= length
    group = np.cumsum(shared[suffixes] < length)
    kept = whole[suffixes]
    suffixes, group = suffixes[kept], group[kept]
    document, start = order[source[suffixes], 0], order[source[suffixes], 1] + inside[suffixes]
    ranked = np.lexsort((start, document, group))
    g, d, s = group[ranked], document[ranked], start[ranked]
    first = np.maximum.accumulate(np.where(np.append(True, g[1:] != g[:-1]), np.arange(len(g)), 0)) if len(g) else g
    found = np.sort(suffixes[ranked[(d != d[first]) | (s != s[first])]])
    return [own - (end - size) for own, end, size in zip(np.split(found, np.searchsorted(found, ends[:-1])), ends, sizes)]


# ---- the corpus


_PLACE = pa.schema([("anchor", pa.int64()), ("cover", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("repeats", pa.bool_())])


def _place_key(documents: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return _mixed(documents.astype(np.uint64) * np.uint64(_BASE) + starts.astype(np.uint64))


def _all_places(batch: pa.RecordBatch, anchors: Anchors) -> tuple[np.ndarray, np.ndarray]:
    found = [anchors.places(t.as_py() or b"") for t in batch.column(1).cast(pa.binary())]
    documents = np.repeat(np.array(batch.column(0), np.int64), [len(f) for f in found])
    return documents, np.concatenate([*found, np.zeros((0, 4), np.uint64)])


def _places(docs: DataFrame, length: int) -> DataFrame:
    """Places of all documents. Those that repeat an earlier one of the same batch are marked, and joined where they touch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length)
        for batch in batches:
            document, place = _all_places(batch, anchors)
            start, end = place[:, 2].astype(np.int64), (place[:, 2] + place[:, 3]).astype(np.int64) + length - 1
            order = np.lexsort((start, document, place[:, 1], place[:, 0]))
            new = np.append(True, (place[order[1:], :2] != place[order[:-1], :2]).any(1))[: len(order)]
            first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))] if len(order) else order
            known = (document[order] != document[first]) | (start[order] != start[first])
            fresh, old = order[~known], np.sort(order[known])
            cut = np.append(True, (document[old[1:]] != document[old[:-1]]) | (start[old[1:]] > end[old[:-1]]))[: len(old)]
            begins = np.flatnonzero(cut)
            d, a, b = document[old[begins]], start[old[begins]], end[old[np.append(begins[1:], len(old))[: len(begins)] - 1]]
            own = _place_key(d, a).view(np.int64)
            parts = [(place[fresh, 0].view(np.int64), own), (place[fresh, 1].view(np.int64), own), (document[fresh], d), (start[fresh], a), (end[fresh], b)]
            columns = [pa.array(np.concatenate(p)) for p in parts] + [pa.array(np.arange(len(fresh) + len(d)) >= len(fresh))]
            yield pa.RecordBatch.from_arrays(columns, schema=_PLACE)

    return docs.mapInArrow(run, "anchor long, cover long, doc_id long, start long, end long, repeats boolean")


def _crowded(docs: DataFrame, length: int) -> DataFrame:
    """Each ``anchor`` that very many unlike places share, as far as a sample of documents shows."""
    places = _places(docs.sample(_SAMPLE, seed=1), length).where("not repeats").groupBy("anchor").agg(F.count("*").alias("n"))
    found = places.where(F.col("n") > max(1, _MOST_PLACES * _SAMPLE)).orderBy(F.desc("n"), "anchor").limit(_MOST_CROWDED)
    return found.select("anchor", F.lit(True).alias("crowded"))


_STRING = pa.schema([("anchor", pa.int64()), ("string", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("text", pa.binary())])


def _single_strings(places: list[tuple[int, int, int, bytes]], length: int) -> list[tuple]:
    """Rows of _STRING for every string of the places (anchor, document, start, text).

    Of equal strings only the first is left to compare; the others are known to repeat it, and have an ``end``.
    """
    first: dict[tuple[int, int], tuple[int, int]] = {}
    known = []
    for anchor, document, start, text in sorted(places, key=lambda p: p[1:3]):
        for at in range(len(text) - length + 1):
            key = anchor, int.from_bytes(blake2b(text[at : at + length], digest_size=8).digest(), "big", signed=True)
            here = document, start + at
            if first.setdefault(key, here) == here:
                continue
            if known and known[-1][2] == document and known[-1][3] <= start + at <= known[-1][4]:
                known[-1][4] = start + at + length
            else:
                known.append([document, start + at, document, start + at, start + at + length, None])
    return [(*key, *here, None, None) for key, here in first.items()] + known


def _shared_strings(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """Repeats among ``places``: ``doc_id``, ``start``, ``end``. Strings of crowded anchors are compared one by one."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                found = batch.column(2)
                source = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy())).tolist()
                texts, documents = batch.column(1).cast(pa.binary()).to_pylist(), batch.column(0).to_pylist()
                together, single = [], []
                for i, anchor, start, end, crowded in zip(source, *(c.to_pylist() for c in found.flatten().flatten())):
                    (single if crowded else together).append((anchor, documents[i], start, texts[i][start:end]))
                out = [(anchor, 0, d, s, None, text) for anchor, d, s, text in together] + _single_strings(single, length)
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], f.type) for i, f in enumerate(_STRING)], schema=_STRING)

    def spans(out: list[tuple[int, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(3)], ["doc_id", "start", "end"])

    def shard(held: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        order = np.array([r[1:3] for r in held], np.int64).reshape(-1, 2)
        out = []
        for row, starts in zip(held, repeated_starts([r[3] for r in held], order, length)):
            begins = np.flatnonzero(np.diff(starts, prepend=-length - 1) > length)
            for run in np.split(starts, begins[1:]) if len(starts) else []:
                out.append((row[1], row[2] + int(run[0]), row[2] + int(run[-1]) + length))
        return spans(out)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, bytes]] = []
        size = 0
        string, first = None, None
        for batch in batches:
            out = []
            for anchor, key, document, start, end, text in zip(*(c.to_pylist() for c in batch.columns)):
                if text is None:
                    if end is None and (anchor, key) != string:
                        string, first = (anchor, key), (document, start)
                    elif end is not None or (document, start) != first:
                        out.append((document, start, end or start + length))
                    continue
                row = anchor, document, start, text
                if size >= _SHARD_BYTES and row[0] != held[-1][0]:
                    yield shard(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
            yield spans(out)
        if held:
            yield shard(held)

    wanted = places.groupBy("doc_id").agg(F.collect_set(F.struct("anchor", "start", "end", "crowded")).alias("places"))
    strings = docs.join(wanted, "doc_id").select("doc_id", "text", "places")
    strings = strings.mapInArrow(pick, "anchor long, string long, doc_id long, start long, end long, text binary")
    ordered = strings.repartition("anchor", "string").sortWithinPartitions("anchor", "string", "doc_id", "start")
    return ordered.mapInArrow(compare, "doc_id long, start long, end long")


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cuts every byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier means in a document of smaller ``doc_id``, or before in the same document; strings never go
    across documents, and all are judged on the texts as given. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` and ``kept`` (binary) of every row. Null texts are empty. Rows that repeat
    a ``doc_id`` with the same text count as one document. Documents without an id come after all others,
    in the order of a hash of their text.
    """
    unnamed = F.xxhash64(F.col("text").cast("string")).bitwiseAND(F.lit(_UNNAMED - 1)) + F.lit(_UNNAMED)
    named = docs.select(F.coalesce(F.col("doc_id").cast("long"), unnamed).alias("key"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = named.select(F.col("key").alias("doc_id"), "text")
    # Equal places of one batch are joined already, so that few rows share an anchor and a cover.
    placed = _places(rows, length).join(F.broadcast(_crowded(rows, length)), "anchor", "left")
    placed = placed.withColumn("salt", F.when(F.col("crowded"), F.xxhash64("cover"))).repartition("anchor", "salt")
    alike = Window.partitionBy("anchor", "salt", "cover").orderBy("doc_id", "start")
    shared = Window.partitionBy("anchor", "salt")
    placed = placed.withColumn("repeats", F.col("repeats") | (F.rank().over(alike) > 1))
    known = F.col("salt").isNotNull()
    unlike = known | (F.min("cover").over(shared) != F.max("cover").over(shared))
    crowded = known | (F.count_if(~F.col("repeats")).over(shared) > _MOST_PLACES)
    placed = placed.withColumns({"unlike": unlike, "crowded": crowded}).where("repeats or unlike")
    placed = written(placed.select("anchor", "doc_id", "start", "end", "repeats", "crowded"), "repeated-places")
    unlike = placed.where("not repeats").select("anchor", "doc_id", "start", "end", "crowded")
    strings = _shared_strings(rows, unlike, length)
    spans = placed.where("repeats").select("doc_id", "start", "end").union(strings)
    spans = spans.groupBy(F.col("doc_id").alias("key")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                data, kept, at, n = text.as_py() or b"", [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in found.as_py() or ()):
                    if start > at or not n:
                        kept.append(data[at:start])
                        n += 1
                    at = max(at, end)
                rest = b"".join([*kept, data[at:]])
                out.append((len(data), len(data) - len(rest), n, rest))
            columns = [pa.array([o[i] for o in out], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return named.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
