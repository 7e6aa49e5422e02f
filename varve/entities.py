"""Source table definitions. Ingestion, history and quality jobs are driven entirely by this metadata."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date

from varve.days import parse_day
from varve.errors import InvalidEntityDefinition, UnknownEntity

# Maps each supported logical column type to its Spark SQL type.
SQL_TYPES = {
    "text": "string",
    "integer": "bigint",
    "money": "decimal(18,2)",
    "number": "double",
    "date": "date",
}

# Internal and partition columns that are added alongside the declared columns.
RESERVED_NAMES = frozenset(
    """row_id row_hash ds ds_first ds_deleted change_kind erased last_action domain entity product
    file_id line_id line header fields reason bad_column cast_failed n_copies kept_row_id n_loaded
    old new live was_live valid_from valid_to shared_hash verdict current_ds""".split()
)
RESERVED_PREFIX = "previous_"


def is_reserved(name: str) -> bool:
    return name in RESERVED_NAMES or name.startswith(RESERVED_PREFIX)


def _validate_identifier(name: str) -> None:
    if not re.fullmatch("[a-z][a-z0-9_]*", name):
        raise InvalidEntityDefinition(f"{name!r} is not a lower-case identifier")


@dataclass(frozen=True)
class Field:
    """A column definition.

    Attributes:
        name: the column name in the lake.
        kind: the logical type, one of ``SQL_TYPES``.
        key: whether the column is part of the entity's primary key.
        personal: whether the column contains PII and is subject to masking and erasure.
        optional: whether a file may omit the column, in which case it is null.
        repeatable: whether the column may be duplicated in a header; the first occurrence is used.
        source_name: the column name in file headers, if different from ``name``.
        plausible: a SQL predicate that valid values satisfy, checked by the quality jobs.
        references: a foreign key target as ``<entity>.<column>``, checked by the quality jobs.
        since: the effective date of a column added through schema evolution.
    """

    name: str
    kind: str = "text"
    key: bool = False
    personal: bool = False
    optional: bool = False
    repeatable: bool = False
    source_name: str | None = None
    plausible: str | None = None
    references: str | None = None
    since: date | None = None

    def __post_init__(self) -> None:
        _validate_identifier(self.name)
        if is_reserved(self.name):
            raise InvalidEntityDefinition(
                f"{self.name!r} is reserved; give it as source_name instead"
            )
        if self.kind not in SQL_TYPES:
            raise InvalidEntityDefinition(
                f"{self.name}: kind must be one of {', '.join(SQL_TYPES)}"
            )
        if self.key and (self.optional or self.since):
            raise InvalidEntityDefinition(
                f"{self.name}: a key column must be in every file"
            )
        if self.references is not None and self.references.count(".") != 1:
            raise InvalidEntityDefinition(
                f"{self.name}: references must read <entity>.<column>"
            )
        if self.since is not None:
            object.__setattr__(self, "since", parse_day(self.since))

    @property
    def sql_type(self) -> str:
        return SQL_TYPES[self.kind]

    @property
    def header_name(self) -> str:
        return self.name if self.source_name is None else self.source_name


@dataclass(frozen=True)
class Entity:
    """A source table delivered as a daily full load.

    Attributes:
        name: the name passed to jobs, also used as the table's folder name in each layer.
        fields: the declared columns, in order.
        domain: the data domain that the table is stored under.
        application: the source system; each has its own landing zone.
        file_pattern: the source file name pattern, where ``*`` is a wildcard.
            Defaults to ``<name>_data.csv``.
    """

    name: str
    fields: tuple[Field, ...]
    domain: str = "general"
    application: str = "default"
    file_pattern: str = ""

    def __post_init__(self) -> None:
        object.__setattr__(self, "fields", tuple(self.fields))
        object.__setattr__(
            self, "file_pattern", self.file_pattern or f"{self.name}_data.csv"
        )
        for name in (self.name, self.domain, self.application):
            _validate_identifier(name)
        if not self.key:
            raise InvalidEntityDefinition(f"{self.name} declares no key column")
        for names in (self.columns, self.header_names):
            if len(set(names)) < len(names):
                raise InvalidEntityDefinition(f"{self.name} declares a column twice")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        return [field.name for field in self.fields if field.key]

    @property
    def attributes(self) -> list[str]:
        """The names of the non-key columns."""
        return [field.name for field in self.fields if not field.key]

    @property
    def personal(self) -> list[str]:
        return [field.name for field in self.fields if field.personal]

    @property
    def header_names(self) -> list[str]:
        return [field.header_name for field in self.fields]

    @property
    def schema(self) -> dict[str, str]:
        """The Spark type of each declared column."""
        return {field.name: field.sql_type for field in self.fields}

    @property
    def file_regex(self) -> str:
        """``file_pattern`` as a regex compatible with both Python and Spark."""
        return ".*".join(re.escape(part) for part in self.file_pattern.split("*"))

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def owns(self, file_name: str) -> bool:
        return re.fullmatch(self.file_regex, file_name) is not None

    def header_faults(self, header: Sequence[str]) -> list[str]:
        """Return the validation errors for a file header, or an empty list if it is valid."""
        errors = []
        for field in self.fields:
            occurrences = header.count(field.header_name)
            if occurrences == 0 and not field.optional:
                errors.append(f"{field.header_name} is missing")
            if occurrences > 1 and not field.repeatable:
                errors.append(f"{field.header_name} is repeated")
        return errors

    def on(self, day: date) -> Entity:
        """Return the entity definition as of ``day``, excluding columns added later."""
        return replace(
            self, fields=[f for f in self.fields if f.since is None or f.since <= day]
        )

    def with_field(self, field: Field) -> Entity:
        return replace(self, fields=(*self.fields, field))

    def amended(self, **overrides: dict[str, object]) -> Entity:
        """Return a copy with per-column overrides, e.g. ``amended(address={"optional": True})``."""
        if unknown_columns := overrides.keys() - set(self.columns):
            raise InvalidEntityDefinition(
                f"{self.name} has no column {', '.join(sorted(unknown_columns))}"
            )
        return replace(
            self, fields=[replace(f, **overrides.get(f.name, {})) for f in self.fields]
        )


class Registry:
    """The entities in a lake, with case-insensitive lookup by name."""

    def __init__(self, entities: Iterable[Entity]):
        self._entities: dict[str, Entity] = {}
        for entity in entities:
            if entity.name in self._entities:
                raise InvalidEntityDefinition(f"{entity.name} is registered twice")
            self._entities[entity.name] = entity

    def __iter__(self) -> Iterator[Entity]:
        return iter(self._entities.values())

    def __getitem__(self, name: str) -> Entity:
        try:
            return self._entities[name.lower()]
        except KeyError:
            registered_names = ", ".join(self._entities)
            raise UnknownEntity(
                f"unknown entity {name!r}; registered are: {registered_names}"
            ) from None

    @classmethod
    def from_json(cls, text: str) -> Registry:
        """Parse a JSON array of entity definitions whose keys match ``Entity`` and ``Field`` attributes."""
        try:
            return cls(
                Entity(
                    **{
                        **entity,
                        "fields": [Field(**field) for field in entity["fields"]],
                    }
                )
                for entity in json.loads(text)
            )
        except (TypeError, KeyError, json.JSONDecodeError) as error:
            raise InvalidEntityDefinition(f"malformed description: {error}") from error

    def to_json(self) -> str:
        """Serialize to the format read by ``from_json``, omitting unset attributes."""

        def drop_unset(pairs: list[tuple[str, object]]) -> dict[str, object]:
            return {name: value for name, value in pairs if value not in (None, False)}

        definitions = [asdict(entity, dict_factory=drop_unset) for entity in self]
        return json.dumps(definitions, indent=2, default=str)
