"""SentencePiece vocabularies, and encoding and decoding of text columns with them.

Encoding finds the best path through all pieces that occur in a word. Words of equal length
advance together: for every end position the hashes of all substrings that end there
are looked up among the sorted hashes of the vocabulary, and the best continuation of
each word is kept as a back pointer.

Two kinds of models are read. For ``unigram`` models the best path has the greatest sum of scores, and
of equal paths the one with the longer last piece. ``bpe`` models merge neighbours by rank, which no
sum of scores reproduces; there a path is valid when every two neighbouring pieces are what
merging their joined characters gives. Exactly one path is, and it is the merged one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
_RUNS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_BASE = 0x9E3779B97F4A7C15
# Texts are split into words in blocks of about this many characters.
_TEXT_BLOCK = 4 << 20
# Up to this many words of one length are searched one by one.
_FEW_WORDS = 16


@dataclass(frozen=True)
class PieceModel:
    """What encoding needs of a model file; ``ids`` has the ordinary pieces only."""

    kind: str
    ids: dict[str, int]
    scores: list[float]
    texts: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    dummy_prefix: bool
    merges: Merges | None


def load_model(path: str) -> PieceModel:
    """Reads a ``.model`` file. Models that rewrite characters or drop white space are refused."""
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    with open(path, "rb") as file:
        data = file.read()
    spec = sentencepiece_model_pb2.ModelProto.FromString(data)
    vocabulary = SentencePieceProcessor(model_proto=data)
    kind = {1: "unigram", 2: "bpe"}.get(spec.trainer_spec.model_type)
    normalizer = spec.normalizer_spec
    if kind is None or normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces or not normalizer.escape_whitespaces:
        raise ValueError(f"{path}: only unigram and bpe models that keep text as it is can be used")
    special = lambda i: vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i)
    size = vocabulary.vocab_size()
    names = [vocabulary.id_to_piece(i) for i in range(size)]
    ids = {names[i]: i for i in range(size) if not special(i)}
    if any(SPACE in name.lstrip(SPACE) for name in ids):
        raise ValueError(f"{path}: pieces that go on after a space can't be used")
    texts = [b"" if vocabulary.is_control(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
    byte_ids = [-1] * 256
    for i in filter(vocabulary.is_byte, range(size)):
        value = int(names[i][3:5], 16)
        byte_ids[value], texts[i] = i, bytes([value])
    texts[vocabulary.unk_id()] = " ⁇ ".encode()
    scores = [vocabulary.get_score(i) for i in range(size)]
    return PieceModel(
        kind, ids, scores, texts, byte_ids if min(byte_ids) >= 0 else [], vocabulary.unk_id(), normalizer.add_dummy_prefix,
        Merges(ids, scores) if kind == "bpe" else None,
    )


class KeyTable:
    """Small numbers by 64-bit key: sorted keys, and marks by hash that most missing keys fail at."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order].astype(np.int64)
        self.shift = np.uint64(64 - max(32 * len(keys), 2).bit_length())
        self.marks = np.zeros(1 << (64 - int(self.shift)), bool)
        self.marks[self._slots(keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(_BASE)) >> self.shift

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for missing ones."""
        out = np.full(wanted.shape, -1, np.int64)
        at = np.nonzero(self.marks[self._slots(wanted)])
        some = wanted[at]
        place = np.minimum(np.searchsorted(self.keys, some), len(self.keys) - 1)
        out[at] = np.where(self.keys[place] == some, self.values[place], -1)
        return out


def _merged(text: str, ids: dict[str, int], scores: list[float]) -> tuple[list[str], tuple[str, str] | None]:
    """What merging the characters of a text by score leaves, and the two parts that merged last."""
    parts, last = list(text), None
    # Score of merging each part with the next, or None where that is no piece.
    gains = [scores[ids[a + b]] if a + b in ids else None for a, b in zip(text, text[1:])]
    while possible := [g for g in gains if g is not None]:
        i = gains.index(max(possible))
        last = parts[i], parts[i + 1]
        parts[i : i + 2] = ["".join(last)]
        del gains[i]
        for j in (i - 1, i):
            if 0 <= j < len(gains):
                both = parts[j] + parts[j + 1]
                gains[j] = scores[ids[both]] if both in ids else None
    return parts, last


class Merges:
    """Tells whether two pieces stay apart when their joined characters are merged by score.

    Merging is followed backwards from the two pieces: the later of the merges that made the parts at the border
    is undone, until single characters are left. The pieces join if at any time the two parts at the border
    make a piece that comes before the merge undone last; among equals the left one comes first.
    This needs pieces that are made after their own parts. The few others are merged as characters.
    """

    def __init__(self, ids: dict[str, int], scores: list[float]):
        self.ids, self.scores = ids, scores
        self.names = {i: name for name, i in ids.items()}
        order = sorted(ids.values(), key=lambda i: -scores[i])
        # When a piece is made: -1 for characters, which are there from the start.
        self.time = np.full(len(scores), -1, np.int64)
        self.time[order] = np.arange(len(order))
        self.left, self.right = np.arange(len(scores)), np.arange(len(scores))
        self.never, self.irregular = np.zeros(len(scores), bool), np.zeros(len(scores), bool)
        joined = {}
        for name, i in sorted(ids.items(), key=lambda piece: len(piece[0])):
            if len(name) == 1:
                self.time[i] = -1
                continue
            parts, last = _merged(name, ids, scores)
            if len(parts) == 1:
                halves = [ids[part] for part in last]
                self.left[i], self.right[i] = halves
                self.irregular[i] = self.irregular[halves].any() or self.time[halves].max() > self.time[i]
            else:
                self.never[i] = True
            for at in range(1, len(name)):
                if name[:at] in ids and name[at:] in ids:
                    joined[ids[name[:at]] << 32 | ids[name[at:]]] = int(self.time[i])
        # Where no two pieces join, a pair that is never asked for keeps the table from being empty.
        joined = joined or {0: len(scores)}
        self.joined_at = KeyTable(np.array(list(joined), np.uint64), np.array(list(joined.values())))
        self.known: dict[int, bool] = {}
        self.recent: np.ndarray | None = None
        self.lists: tuple | None = None

    def apart(self, left: int, right: int) -> bool:
        """Pieces below 0 are unknown characters or the start of the word, and stay apart from all."""
        pair = left << 32 | right
        found = self.known.get(pair) if left >= 0 and right >= 0 else True
        if found is None:
            slow = self.irregular[left] or self.irregular[right] or self.never[left] or self.never[right]
            found = self.known[pair] = self._stay(left, right) if slow else self._follow(left, right)
        return found

    def _follow(self, left: int, right: int) -> bool:
        if self.lists is None:
            joined_at = dict(zip(self.joined_at.keys.tolist(), self.joined_at.values.tolist()))
            self.lists = joined_at, self.time.tolist(), self.left.tolist(), self.right.tolist()
        joined_at, time, first, last = self.lists
        before = len(time)
        while joined_at.get(left << 32 | right, before) >= before:
            if time[left] < 0 and time[right] < 0:
                return True
            if time[left] > time[right]:
                before, left = time[left], last[left]
            else:
                before, right = time[right] + 1, first[right]
        return False

    def all_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The same for many pairs."""
        if self.recent is None:  # the answers given last, by hash of the pair; made where it is used
            self.recent = np.full(1 << 20, -1, np.int64)
        pairs = (left << 32 | right) << 1
        slots = (pairs * 0x9E3779B1 >> 20) & (len(self.recent) - 1)
        stored = self.recent[slots]
        real = (left >= 0) & (right >= 0)
        out = ~real | (stored & 1 == 1)
        new = np.flatnonzero(real & (stored >> 1 != pairs >> 1))
        out[new] = self._followed(left[new], right[new])
        self.recent[slots[new]] = pairs[new] | out[new]
        return out

    def _stay(self, left: int, right: int) -> bool:
        names = [self.names[left], self.names[right]]
        return _merged("".join(names), self.ids, self.scores)[0] == names

    def _followed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        out, slow = np.zeros(len(left), bool), self.irregular[left] | self.irregular[right]
        out[slow] = [self._stay(*pair) for pair in zip(left[slow].tolist(), right[slow].tolist())]
        at = np.flatnonzero(~slow)
        at = at[~(self.never[left[at]] | self.never[right[at]])]
        a, b, before = left[at], right[at], np.full(len(at), len(self.time))
        while len(at):
            joined_at = self.joined_at.find((a << 32 | b).astype(np.uint64))
            stays = (joined_at < 0) | (joined_at >= before)
            made_a, made_b = self.time[a], self.time[b]
            whole = (made_a < 0) & (made_b < 0)
            out[at[stays & whole]] = True
            on = stays & ~whole
            at, a, b, made_a, made_b = at[on], a[on], b[on], made_a[on], made_b[on]
            undo_left = made_a > made_b
            before = np.where(undo_left, made_a, made_b + 1)
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
        return out


def word_runs(text: str) -> list[str]:
    """Parts of a text that pieces never cross: words with the spaces before them, and line ends."""
    runs = []
    for i, line in enumerate(text.split("\n")):
        if i:
            runs.append("\n")
        if SPACE * 2 in line:
            runs += _RUNS.findall(line)
        elif line:
            words = line.split(SPACE)
            runs += [words[0]] * bool(words[0]) + [SPACE + w for w in words[1:]]
    return runs


class Encoder:
    """Piece ids of words, by a path search over all words of equal length at once."""

    def __init__(self, model: PieceModel, most_words: int = 300_000):
        self.model, self.most_words = model, most_words
        self.merges = model.merges
        self.known: dict[str, bytes] = {}
        by_length: dict[int, list[tuple[str, int]]] = {}
        for name, i in model.ids.items():
            by_length.setdefault(len(name), []).append((name, i))
        self.tables = {}
        for length, entries in by_length.items():
            keys = self._prefixes([name for name, _ in entries], length)[:, length]
            self.tables[length] = KeyTable(keys, np.array([i for _, i in entries]))
        self.scores = np.array(model.scores, np.float32)
        self.unknown_score = np.float32(min(model.scores) - 10)
        self.split_lines = not any("\n" in name for name in model.ids)

    @staticmethod
    def _prefixes(words: list[str], length: int) -> np.ndarray:
        """Rolling hashes of the first 0, 1, ... ``length`` characters of each word."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length).astype(np.uint64)
        codes = (codes + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        codes ^= codes >> np.uint64(31)
        out = np.zeros((len(words), length + 1), np.uint64)
        for i in range(length):
            out[:, i + 1] = out[:, i] * np.uint64(_BASE) + codes[:, i]
        return out

    def _search(self, words: list[str], length: int) -> list[bytes]:
        prefixes, n = self._prefixes(words, length), len(words)
        best = np.full((n, length + 1), -np.inf, np.float32)
        best[:, 0] = 0
        piece, start = np.full((n, length + 1), -1, np.int64), np.zeros((n, length + 1), np.int64)
        found, any_hit = {}, {}
        for size in sorted((s for s in self.tables if s <= length), reverse=True):
            wanted = prefixes[:, size:] - prefixes[:, : length + 1 - size] * np.uint64(pow(_BASE, size, 1 << 64))
            found[size] = self.tables[size].find(wanted)
            any_hit[size] = (found[size] >= 0).any(axis=0).tolist()
        for end in range(1, length + 1):
            options = []
            for size, ids in found.items():
                if size <= end and any_hit[size][end - size]:
                    own = ids[:, end - size]
                    options.append((size, own >= 0, own))
            alone = ~options[-1][1] if options and options[-1][0] == 1 else np.ones(n, bool)
            if alone.any():
                options.append((1, alone, np.full(n, -1)))
            if self.merges:
                self._keep_merged(options, piece, end)
            for size, hit, ids in options:
                if self.merges:
                    value = np.where(hit, np.float32(0), np.float32(-np.inf))
                else:
                    gain = np.where(ids < 0, self.unknown_score, self.scores[ids])
                    value = np.where(hit, best[:, end - size] + gain, np.float32(-np.inf))
                better = value > best[:, end]
                best[better, end], piece[better, end], start[better, end] = value[better], ids[better], end - size
        return self._paths(words, piece, start)

    def _search_one(self, word: str) -> bytes:
        """The same search for one word, for lengths that few words share."""
        ids, unknown = self.model.ids, self.unknown_score
        sizes = sorted(self.tables, reverse=True)
        best, piece, start = [np.float32(0)], [-1], [0]
        for end in range(1, len(word) + 1):
            options = [(size, ids[part]) for size in sizes if size <= end and (part := word[end - size : end]) in ids]
            if not options or options[-1][0] > 1:
                options.append((1, -1))
            size, own = options[-1]
            if not self.merges:
                scored = [(best[end - s] + (self.scores[i] if i >= 0 else unknown), s, i) for s, i in options]
                score, size, own = max(scored, key=lambda o: o[:2])
                best.append(score)
            elif len(options) > 1:
                size, own = next(o for o in options if self.merges.apart(piece[end - o[0]], o[1]))
            piece.append(own)
            start.append(end - size)
        return self._path(word, piece, start)

    def _path(self, word: str, piece: Sequence[int], start: Sequence[int]) -> bytes:
        path, at = [], len(word)
        while at:
            own, at = int(piece[at]), int(start[at])
            path += [own] if own >= 0 else self._unknown(word[at])[::-1]
        return np.array(path[::-1], np.int32).tobytes()

    def _paths(self, words: list[str], piece: np.ndarray, start: np.ndarray) -> list[bytes]:
        """Follows the back pointers of all words, and gives each word's ids as 32-bit integers."""
        row, end, steps = np.arange(len(words)), np.full(len(words), start.shape[1] - 1), []
        while end.any():
            steps.append(np.where(end > 0, piece[row, end], -2))
            end = start[row, end]
        ids = np.array(steps[::-1], np.int32).T
        real = ids != -2
        data = ids[real].tobytes()
        ends = (np.cumsum(real.sum(axis=1)) * 4).tolist()
        out = [data[a:b] for a, b in zip([0, *ends], ends)]
        for i in np.flatnonzero((ids == -1).any(axis=1)).tolist():
            out[i] = self._path(words[i], piece[i], start[i])
        return out

    def _keep_merged(self, options: list[tuple[int, np.ndarray, np.ndarray]], piece: np.ndarray, end: int) -> None:
        """Where a word has several options, leaves only those that stay apart from the piece before."""
        unsure = np.sum([hit for _, hit, _ in options], axis=0) > 1
        checks = [np.flatnonzero(hit & unsure) for _, hit, _ in options]
        before = np.concatenate([piece[at, end - size] for at, (size, _, _) in zip(checks, options)])
        apart = self.merges.all_apart(before, np.concatenate([ids[at] for at, (_, _, ids) in zip(checks, options)]))
        for at, (_, hit, _), kept in zip(checks, options, np.split(apart, np.cumsum([len(at) for at in checks])[:-1])):
            hit[at] = kept

    def _unknown(self, character: str) -> list[int]:
        if not self.model.byte_ids:
            return [self.model.unknown_id]
        return [self.model.byte_ids[b] for b in character.encode("utf-8", "replace")]

    def learn(self, words: Iterable[str]) -> None:
        """Encodes words not met before, in groups of equal length and bounded size."""
        groups: dict[int, list[str]] = {}
        for word in words:
            groups.setdefault(len(word), []).append(word)
        for length, group in groups.items():
            if len(group) <= _FEW_WORDS:
                self.known.update((word, self._search_one(word)) for word in group)
                continue
            step = max(1, 200_000 // length)
            for at in range(0, len(group), step):
                self.known.update(zip(group[at : at + step], self._search(group[at : at + step], length)))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; none for null and empty ones."""
        out: list[np.ndarray] = []
        while len(out) < len(texts):
            split, size = [], 0
            while len(out) + len(split) < len(texts) and size < _TEXT_BLOCK:
                text = (texts[len(out) + len(split)] or "").replace(" ", SPACE)
                text = SPACE + text if text and self.model.dummy_prefix else text
                split.append(word_runs(text) if self.split_lines else _RUNS.findall(text))
                size += len(text)
            if len(self.known) > self.most_words:
                self.known.clear()
            self.learn({w for words in split for w in words if w not in self.known})
            out += [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]
        return out


def _int_lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*rows, np.zeros(0, np.int32)]), pa.int32()))


def encode(text: Column, model: PieceModel) -> Column:
    """Array of piece ids of a text column, as the model's own tokenizer gives them; empty for null texts."""

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        for array in arrays:
            yield _int_lists(encoder.encode(array.to_pylist()))

    return F.arrow_udf(run, "array<int>")(text)


def ids_text(ids: list[int] | np.ndarray, model: PieceModel) -> str:
    """Text of piece ids; the space that encoding puts in front is taken off again."""
    text = b"".join([model.texts[i] for i in ids]).decode("utf-8", "replace")
    return text[1:] if model.dummy_prefix and text[:1] == " " else text


def decode(ids: Column, model: PieceModel) -> Column:
    """Text of a column of piece ids; empty for null and empty arrays."""

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            yield pa.array([ids_text(row.as_py() or (), model) for row in array], pa.string())

    return F.arrow_udf(run, "string")(ids)


def encode_checked(text: Column, model: PieceModel) -> Column:
    """Struct of ``piece_ids`` and ``round_trip``, true where decoding them gives the text again.

    A space marker in the text counts as a space. Checking here spares sending the ids to a second
    Python worker.
    """

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        for array in arrays:
            ids, same = [], []
            for at in range(0, len(array), 2048):
                texts = array.slice(at, 2048).to_pylist()
                found = encoder.encode(texts)
                same += [ids_text(own.tolist(), model) == (t or "").replace(SPACE, " ") for own, t in zip(found, texts)]
                ids += found
            yield pa.StructArray.from_arrays([_int_lists(ids), pa.array(same, pa.bool_())], ["piece_ids", "round_trip"])

    return F.arrow_udf(run, "struct<piece_ids:array<int>,round_trip:boolean>")(text)
