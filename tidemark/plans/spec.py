"""Mapping specifications: plain, immutable values passed to the operators.

A :class:`Mapping` names a staging source, a typed target and one rule per
target column. Six rule kinds exist and the list is closed:

* :class:`Direct` copies a staged column, then types it.
* :class:`Constant` gives the same text on every row, then types it.
* :class:`Null` leaves the column deliberately empty.
* :class:`ValueMap` translates codes, ignoring case and outer white space.
* :class:`Lookup` resolves a code or name to a value of another table.
* :class:`Expression` substitutes ``{column}`` tokens into a text template.

A :class:`TargetContract` describes the typed target: column names, Spark
types, maximum text lengths and which column the target generates itself.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass, field

from pyspark.sql import types as T

TEMPLATE_TOKEN = re.compile(r"\{([a-zA-Z0-9_]+)\}")


@dataclass(frozen=True)
class Direct:
    target: str
    source: str | None


@dataclass(frozen=True)
class Constant:
    target: str
    value: str | None


@dataclass(frozen=True)
class Null:
    target: str


@dataclass(frozen=True)
class ValueMap:
    """Codes are matched on cleaned, upper-cased text.

    ``pairs`` maps source codes to target text (which may be NULL). A code not
    in the map fails the row unless ``allow_unmapped`` is set, in which case
    ``default`` (possibly NULL) is used.
    """

    target: str
    source: str | None
    pairs: tuple[tuple[str, str | None], ...]
    allow_unmapped: bool = False
    default: str | None = None


@dataclass(frozen=True)
class Lookup:
    """Resolve ``source`` against ``table.match`` and return ``table.returns``.

    Keys match on cleaned, lower-cased text. Among lookup rows sharing a key
    the greatest ``order_by`` value wins (the return column by default). A blank
    source gives NULL; a miss fails the row unless ``allow_unmapped`` is set.
    """

    target: str
    source: str | None
    table: str
    match: str
    returns: str
    allow_unmapped: bool = False
    default: str | None = None
    order_by: str | None = None


@dataclass(frozen=True)
class Expression:
    target: str
    template: str

    def tokens(self) -> list[str]:
        return TEMPLATE_TOKEN.findall(self.template)


Rule = Direct | Constant | Null | ValueMap | Lookup | Expression


@dataclass(frozen=True)
class TargetColumn:
    name: str
    dtype: T.DataType
    max_length: int | None = None
    nullable: bool = True
    generated: bool = False
    unique: bool = False


@dataclass(frozen=True)
class TargetContract:
    """The typed shape of a target table, generated id column included."""

    name: str
    columns: tuple[TargetColumn, ...]

    def column(self, name: str) -> TargetColumn | None:
        return next((c for c in self.columns if c.name == name), None)

    @property
    def generated(self) -> TargetColumn | None:
        return next((c for c in self.columns if c.generated), None)

    @property
    def mapped_columns(self) -> tuple[TargetColumn, ...]:
        return tuple(c for c in self.columns if not c.generated)

    def schema(self, include_generated: bool = True) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.dtype, True) for c in self.columns if include_generated or not c.generated]
        )


@dataclass(frozen=True)
class Mapping:
    """A named way to turn one staging table into rows of one target table."""

    name: str
    source: str
    target: str
    rules: tuple[Rule, ...]
    row_filter: str | None = None
    key: tuple[str, ...] = field(default_factory=tuple)

    def rule_for(self, target_column: str) -> Rule | None:
        return next((r for r in self.rules if r.target == target_column), None)

    def source_columns_read(self) -> set[str]:
        """Staging columns read by any rule or template token."""
        read: set[str] = set()
        for r in self.rules:
            if isinstance(r, (Direct, ValueMap, Lookup)) and r.source:
                read.add(r.source)
            elif isinstance(r, Expression):
                read.update(r.tokens())
        return read

    def discarded_columns(self, stage_columns: list[str]) -> list[str]:
        """Staging columns no rule reads, bookkeeping columns aside."""
        read = self.source_columns_read()
        return [c for c in stage_columns if c not in read and not c.startswith("_src_")]

    def to_json(self) -> str:
        def encode(r: Rule) -> dict:
            return {"kind": type(r).__name__, **asdict(r)}

        return json.dumps(
            {
                "name": self.name,
                "source": self.source,
                "target": self.target,
                "row_filter": self.row_filter,
                "key": list(self.key),
                "rules": [encode(r) for r in self.rules],
            }
        )

    @staticmethod
    def from_json(text: str) -> Mapping:
        kinds = {k.__name__: k for k in (Direct, Constant, Null, ValueMap, Lookup, Expression)}
        raw = json.loads(text)
        rules = []
        for r in raw["rules"]:
            kind = kinds[r.pop("kind")]
            if kind is ValueMap:
                r["pairs"] = tuple(tuple(p) for p in r["pairs"])
            rules.append(kind(**r))
        return Mapping(raw["name"], raw["source"], raw["target"], tuple(rules), raw.get("row_filter"),
                       tuple(raw.get("key", ())))
