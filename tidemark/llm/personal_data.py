"""Search for personal data in texts, with patterns that the corpus itself teaches.

E-mail addresses, IP addresses, card and phone numbers of the usual forms are found by their
form. They are the seeds of a bootstrapping search for identifiers that the forms miss (numbers with a
digit missing, phone numbers without a country code, addresses at a local host): each mention
of an identifier has lexical patterns, the words around it. Patterns and identifiers make up a graph. A
pattern is trusted for a kind when nearly all identifiers that it leads to are known ones of that kind,
and what else a trusted pattern leads to becomes known in turn, until no more is found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import written

KINDS = ("email", "ip", "card", "phone")
# An address up to its domain is read backwards from the sign, so that long runs without one cost nothing.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")

# What may be an identifier: anything around an at sign, and numbers of six digits or more that stand alone.
_ADDRESS = re.compile(r"(?<![^\s@<>()\[\]\"',;:])[^\s@<>()\[\]\"',;:]++@[^\s@<>()\[\]\"',;:]*[^\W_]")
_NUMBER = re.compile(r"(?<![0-9A-Za-z])(?<![0-9][ ().-])\+?\(?[0-9](?:[ ().-]{0,2}[0-9])++(?![0-9A-Za-z])")
_LEAST_DIGITS = 6
# Words around a mention are looked for within this many characters.
_REACH = 80
_WORD = re.compile(r"[^\W\d_]+|[^\s\w]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit at the end of a card number is right."""
    doubled = sum(map(int, "".join(str(2 * int(d)) for d in digits[-2::-2])))
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and (local := _LOCAL_END.search(text, max(end, start - 64), start)) and local.start() < start:
            start = local.start()
        if start < m.start():
            end = m.end()
            yield start, end


def scan(text: str) -> list[tuple[int, int, int]]:
    """(index in KINDS, start, end) of all personal data of the usual forms, in this order."""
    if not _MARK.search(text):
        return []
    found = [(0, *span) for span in _emails(text)] if "@" in text else []
    # Digits are compared by length first, as a number may be very long.
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def others(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Spans that may be identifiers and do not touch known ones."""
    if not _MARK.search(text):
        return []
    found = [m.span() for m in _ADDRESS.finditer(text)] if "@" in text else []
    found += [m.span() for m in _NUMBER.finditer(text) if m.end() - m.start() >= _LEAST_DIGITS and len(_digits(m[0])) >= _LEAST_DIGITS]
    free, taken = [], sorted((a, b) for _, a, b in known)
    at, end = 0, 0
    for start, stop in sorted(found):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start >= end and (at == len(taken) or taken[at][0] >= stop):
            free.append((start, stop))
            end = stop
    return free


def patterns(text: str, start: int, end: int) -> list[str]:
    """Words around a mention: the two before it, and the one before with the one after. Signs count as words.

    The mention itself stands as ``@`` or ``#``, so that patterns of addresses and of numbers are kept apart.
    """
    slot = "@" if "@" in text[start:end] else "#"
    before = _WORD.findall(text[max(0, start - _REACH) : start].lower())[-2:]
    after = _WORD.findall(text[end : end + _REACH].lower())[:1]
    found = [" ".join([*before, slot])] if len(before) == 2 else []
    return [*found, " ".join([before[-1], "_", *after])] if before and after else found


def _mentions(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id`` and ``mentions`` of each row; mentions have a null ``kind`` where the form tells nothing."""
    mention = pa.struct(
        [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.int64()), ("patterns", pa.list_(pa.string()))]
    )

    def described(text: str, kind: int | None, start: int, end: int) -> dict:
        value = xxhash.xxh64_intdigest(text[start:end].lower().encode("utf-8", "replace")) - (1 << 63)
        return {"kind": kind, "start": start, "end": end, "value": value, "patterns": patterns(text, start, end)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(1).cast(pa.binary()):
                text = (value.as_py() or b"").decode("utf-8", "replace")
                known = scan(text)
                found.append([described(text, *k) for k in known] + [described(text, None, *span) for span in others(text, known)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(mention))], ["doc_id", "mentions"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = rows.mapInArrow(run, "doc_id long, mentions array<struct<kind:int,start:int,end:int,value:long,patterns:array<string>>>")
    return written(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "mentions"), "mentions")


def _learned(mentions: DataFrame, least_trust: float) -> DataFrame:
    """``value`` and ``kind`` of the identifiers that trusted patterns lead to."""
    edges = mentions.select("value", "kind", F.explode("patterns").alias("pattern")).groupBy("pattern", "value").agg(F.min("kind").alias("kind"))
    # A pattern that leads to known identifiers only has nothing to teach.
    open_ended = edges.groupBy("pattern").agg(F.count("*").alias("all"), F.count("kind").alias("known")).where("known < all")
    edges = written(edges.join(open_ended.select("pattern"), "pattern"), "pattern-graph")
    learned = edges.select("value", "kind").limit(0)
    while True:
        of_kind = edges.where("kind is not null").groupBy("pattern", "kind").agg(F.count("*").alias("n"))
        best = of_kind.groupBy("pattern").agg(F.max(F.struct("n", (-F.col("kind")).alias("order"))).alias("best"))
        # One more unknown identifier is supposed, so that a few seeds alone never make a pattern trusted.
        trust = F.col("best.n") / (F.col("all") + 1)
        trusted = best.join(edges.groupBy("pattern").agg(F.count("*").alias("all")), "pattern").where(trust >= least_trust)
        trusted = trusted.select("pattern", trust.alias("trust"), (-F.col("best.order")).alias("new_kind"))
        found = edges.where("kind is null").join(trusted, "pattern").groupBy("value").agg(F.max(F.struct("trust", (-F.col("new_kind")).alias("order"))).alias("best"))
        found = written(found.select("value", (-F.col("best.order")).alias("kind")), "identifiers")
        if found.isEmpty():
            return learned
        learned = learned.union(found)
        known = edges.join(found.withColumnRenamed("kind", "new_kind"), "value", "left")
        edges = written(known.select("pattern", "value", F.coalesce("kind", "new_kind").alias("kind")), "pattern-graph")


def personal_data(docs: DataFrame, least_trust: float = 0.8) -> DataFrame:
    """Personal data in every row of ``docs``: ``doc_id``, ``base`` and ``spans``.

    ``base`` holds what has one of the usual forms and ``spans`` also what patterns of words led to, as arrays
    of ``kind``, ``start`` and ``end`` (code points, end exclusive) by the order of KINDS and then
    start. An identifier counts once for a pattern, however many copies of a text hold it. A pattern is
    trusted for a kind when known identifiers of that kind make up the share ``least_trust`` of all that it
    leads to and one more. Null and empty texts have no personal data; repeated rows each get their own result.
    """
    found = _mentions(docs)
    mentions = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    learned = _learned(mentions, least_trust)
    added = mentions.where("kind is null").drop("kind").join(learned, "value")
    added = added.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    span = lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"))
    base = F.transform(F.filter("mentions", lambda m: m["kind"].isNotNull()), span)
    named = lambda spans: F.transform(
        F.array_sort(spans), lambda s: F.struct(F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )
    rows = found.select("row", "doc_id", base.alias("base")).join(added, "row", "left")
    return rows.select("doc_id", named("base").alias("base"), named(F.concat("base", F.coalesce("added", F.array()))).alias("spans"))
