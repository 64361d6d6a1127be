"""Dataset specs: a dataset's columns, validation rules and target tables.

A spec is plain data, usually read from YAML. See the README for the format.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any, Self

import yaml

STRICT = "strict"
LENIENT = "lenient"
PROFILES = (STRICT, LENIENT)

# Supported column types, mapped to their default Spark storage types.
STORAGE_TYPES = {
    "text": "string",
    "integer": "int",
    "long": "bigint",
    "number": "double",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp",
}
NUMERIC_TYPES = ("integer", "long", "number")
SOURCE_FORMATS = ("csv", "json", "parquet")


class SpecError(ValueError):
    """A spec or settings file is incomplete or inconsistent."""


def _require_one_of(label: str, value: str, allowed: Any) -> None:
    if value not in allowed:
        raise SpecError(
            f"unknown {label} {value!r}; expected one of: {', '.join(allowed)}"
        )


def _require_unique(label: str, names: list[str]) -> None:
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise SpecError(f"more than one {label} for: {', '.join(duplicates)}")


def build_dataclass[T](dataclass_type: type[T], values: Mapping[str, Any]) -> T:
    """Build a dataclass from a YAML mapping, raising ``SpecError`` on unknown or missing keys."""
    try:
        return dataclass_type(**values)
    except TypeError as error:
        raise SpecError(f"invalid {dataclass_type.__name__}: {error}") from error


@dataclass(frozen=True)
class Field:
    """A column definition: ``header`` is its source name and ``name`` is its staging name."""

    name: str
    type: str = "text"
    header: str = ""
    stored_as: str = ""

    def __post_init__(self) -> None:
        _require_one_of("column type", self.type, STORAGE_TYPES)
        object.__setattr__(self, "header", self.header or self.name)
        object.__setattr__(
            self, "stored_as", self.stored_as or STORAGE_TYPES[self.type]
        )


@dataclass(frozen=True)
class Rule:
    """A validation rule for one column. It produces at most one error message per row.

    ``minimum`` and ``maximum`` are inclusive and ``above`` is an exclusive lower bound. The
    three ``if_`` fields override the default error messages.
    """

    column: str
    required: bool = True
    minimum: float | None = None
    above: float | None = None
    maximum: float | None = None
    if_missing: str = ""
    if_unreadable: str = ""
    if_out_of_range: str = ""

    def __post_init__(self) -> None:
        if not all(isinstance(bound, int | float) for bound in self.bounds):
            raise SpecError(
                f"the bounds of {self.column} must be numbers, not {self.bounds}"
            )
        if self.maximum is not None and self.maximum < max(self.bounds):
            raise SpecError(f"the bounds of {self.column} leave no valid value")

    @property
    def bounds(self) -> list[float]:
        return [
            bound
            for bound in (self.minimum, self.above, self.maximum)
            if bound is not None
        ]


@dataclass(frozen=True)
class Source:
    """The raw data's path and format. Line breaks in CSV cells are errors unless ``multiline``."""

    path: str
    format: str = "csv"
    multiline: bool = True

    def __post_init__(self) -> None:
        _require_one_of("source format", self.format, SOURCE_FORMATS)


@dataclass(frozen=True)
class Targets:
    """The target tables for a dataset's clean and rejected rows."""

    staging: str
    rejects: str


@dataclass(frozen=True)
class DatasetSpec:
    """The full load configuration for a dataset. Error messages are reported in rule order."""

    name: str
    columns: tuple[Field, ...]
    rules: tuple[Rule, ...] = ()
    profile: str = STRICT
    source: Source | None = None
    targets: Targets | None = None

    def __post_init__(self) -> None:
        _require_one_of("profile", self.profile, PROFILES)
        _require_unique("column", self.names)
        _require_unique("rule", [rule.column for rule in self.rules])
        for rule in self.rules:
            if self.field(rule.column).type not in NUMERIC_TYPES and rule.bounds:
                raise SpecError(f"{rule.column} has bounds but is not numeric")
        default_targets = Targets(f"stg_{self.name}", f"stg_{self.name}_rejects")
        object.__setattr__(self, "targets", self.targets or default_targets)

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.columns]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.columns]

    @property
    def required_headers(self) -> list[str]:
        """The source headers of the required columns."""
        return [self.field(rule.column).header for rule in self.rules if rule.required]

    def field(self, name: str) -> Field:
        _require_one_of("column", name, self.names)
        return self.columns[self.names.index(name)]

    def only(self, *names: str) -> Self:
        """Return a copy of the spec with only the given columns and their rules."""
        rules = tuple(rule for rule in self.rules if rule.column in names)
        return replace(self, columns=tuple(map(self.field, names)), rules=rules)

    def by_name(self) -> Self:
        """Return a copy of the spec for raw data that already uses the staging column names."""
        return replace(
            self, columns=tuple(replace(f, header=f.name) for f in self.columns)
        )

    @classmethod
    def from_yaml(cls, text: str) -> Self:
        values = yaml.safe_load(text)
        if not isinstance(values, dict) or not values.get("columns"):
            raise SpecError(
                "a spec is a YAML mapping with a name and at least one column"
            )
        values["columns"] = tuple(
            build_dataclass(Field, item) for item in values["columns"]
        )
        values["rules"] = tuple(
            build_dataclass(Rule, item) for item in values.get("rules") or ()
        )
        for key, dataclass_type in (("source", Source), ("targets", Targets)):
            if key in values:
                values[key] = build_dataclass(dataclass_type, values[key])
        return build_dataclass(cls, values)

    def to_yaml(self) -> str:
        def drop_unset_fields(items: list[tuple[str, Any]]) -> dict[str, Any]:
            return {key: value for key, value in items if value not in (None, "")}

        values = asdict(self, dict_factory=drop_unset_fields)
        return yaml.safe_dump(
            values, sort_keys=False, allow_unicode=True, default_flow_style=None
        )
