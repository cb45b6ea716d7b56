"""Table specifications: columns, defaults, keys, check constraints and foreign keys.

Parquet enforces none of these, so the operators in `tallyhouse.operators` enforce them as Spark jobs.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from graphlib import TopologicalSorter
from typing import Literal


@dataclass(frozen=True)
class Field:
    """A column definition. `type` is a Spark SQL type or `varchar(n)`; `default` is a SQL expression."""

    name: str
    type: str = "string"
    required: bool = False
    default: str | None = None

    @property
    def max_length(self) -> int | None:
        base_type, _, length = self.type.rstrip(")").partition("(")
        return int(length) if base_type == "varchar" else None

    @property
    def stored_type(self) -> str:
        return self.type if self.max_length is None else "string"


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key that references the primary key of `parent`, with its ON DELETE action."""

    columns: tuple[str, ...]
    parent: str
    on_delete: Literal["restrict", "cascade", "keep"] = "restrict"


@dataclass(frozen=True)
class TableSpec:
    """A table definition. `checks` maps constraint names to SQL predicates; a null result passes."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    def __getitem__(self, name: str) -> Field:
        return {column.name: column for column in self.fields}[name]

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{column.name}` {column.stored_type}" for column in self.fields
        )

    @property
    def required(self) -> list[str]:
        return [
            column.name
            for column in self.fields
            if column.required or column.name in self.key
        ]

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        return [columns for columns in (self.key, *self.unique) if columns]


def group_by_dependency_level(specs: Iterable[TableSpec]) -> list[list[TableSpec]]:
    """Topologically sort tables into levels so that each table's parents are in earlier levels."""
    specs_by_name = {spec.name: spec for spec in specs}
    sorter = TopologicalSorter()
    for spec in specs_by_name.values():
        parents = {
            foreign_key.parent for foreign_key in spec.foreign_keys
        } & specs_by_name.keys()
        sorter.add(spec.name, *sorted(parents - {spec.name}))
    sorter.prepare()
    levels = []
    while ready := sorter.get_ready():
        levels.append([specs_by_name[name] for name in ready])
        sorter.done(*ready)
    return levels
