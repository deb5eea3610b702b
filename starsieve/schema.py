"""Schema documents: field definitions, supplied at launch, that a feed is validated against."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Maps declared scalar types to Spark types. Any other type is stored as a string.
COLUMN_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "FLOAT": DoubleType(),
    "NUMERIC": DoubleType(),
    "BIGNUMERIC": DoubleType(),
    "BOOLEAN": BooleanType(),
    "TIMESTAMP": TimestampType(),
    "DATETIME": TimestampNTZType(),
    "DATE": DateType(),
}

# SQL aliases for the declared types.
TYPE_ALIASES = {
    "INT64": "INTEGER",
    "FLOAT64": "FLOAT",
    "BOOL": "BOOLEAN",
    "STRUCT": "RECORD",
}

MODES = ("NULLABLE", "REQUIRED", "REPEATED")


class SchemaError(ValueError):
    """The schema document is missing or invalid, so the load must not start."""


@dataclass(frozen=True)
class Field:
    """A field definition. Only a RECORD has nested ``fields``."""

    name: str
    type: str
    mode: str = "NULLABLE"
    fields: tuple[Field, ...] = ()

    @property
    def required(self) -> bool:
        return self.mode == "REQUIRED"

    @property
    def repeated(self) -> bool:
        return self.mode == "REPEATED"

    @property
    def is_record(self) -> bool:
        return self.type == "RECORD"

    def column_type(self) -> DataType:
        """Return the Spark data type for this field."""
        if self.is_record:
            data_type = Schema(self.fields).struct_type()
        else:
            data_type = COLUMN_TYPES.get(self.type, StringType())
        return ArrayType(data_type) if self.repeated else data_type

    def definition(self) -> dict[str, Any]:
        """Serialize this field to a schema document entry."""
        entry: dict[str, Any] = {
            "name": self.name,
            "type": self.type,
            "mode": self.mode,
        }
        if self.is_record:
            entry["fields"] = [subfield.definition() for subfield in self.fields]
        return entry


@dataclass(frozen=True)
class Schema:
    """The fields of a feed, in the typed table's column order."""

    fields: tuple[Field, ...]

    @classmethod
    def parse(cls, document: SchemaDocument) -> Schema:
        """Parse a list of fields or ``{"fields": [...]}`` from JSON text or Python objects."""
        if isinstance(document, Schema):
            return document
        if isinstance(document, str):
            try:
                document = json.loads(document)
            except json.JSONDecodeError as error:
                raise SchemaError(
                    f"the schema document is not valid JSON: {error}"
                ) from error
        entries = document.get("fields") if isinstance(document, dict) else document
        return cls(_parse_fields(entries, "the schema document"))

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_names(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    def field(self, name: str) -> Field:
        """Return the top-level field with the given name."""
        if name not in self.names:
            raise SchemaError(f"the schema does not declare {name}")
        return self.fields[self.names.index(name)]

    def paths(self) -> Iterator[tuple[str, ...]]:
        """Yield the key path of every field, including nested fields."""
        for field in self.fields:
            yield (field.name,)
            for subpath in Schema(field.fields).paths():
                yield (field.name, *subpath)

    def struct_type(self) -> StructType:
        """Return the typed table's Spark schema. Tables receive ``required_names`` separately."""
        return StructType([StructField(f.name, f.column_type()) for f in self.fields])

    def to_json(self, indent: int | None = None) -> str:
        return json.dumps(
            {"fields": [field.definition() for field in self.fields]}, indent=indent
        )


SchemaDocument = Schema | str | list | dict


def _parse_fields(entries: Any, parent: str) -> tuple[Field, ...]:
    if not isinstance(entries, list) or not entries:
        raise SchemaError(f"{parent} has no list of fields")
    fields = tuple(_parse_field(entry, parent) for entry in entries)
    if len({field.name.lower() for field in fields}) < len(fields):
        raise SchemaError(f"{parent} declares a name twice; column names ignore case")
    return fields


def _parse_field(entry: Any, parent: str) -> Field:
    match entry:
        case {"name": str(name), "type": str(declared_type)} if name:
            field_type = TYPE_ALIASES.get(declared_type.upper(), declared_type.upper())
        case _:
            raise SchemaError(
                f"{parent} has a field without a name and a type: {entry!r}"
            )
    mode = str(entry.get("mode") or "NULLABLE").upper()
    if mode not in MODES:
        raise SchemaError(f"field {name} has the unknown mode {mode}")
    subfields = (
        _parse_fields(entry.get("fields"), f"record {name}")
        if field_type == "RECORD"
        else ()
    )
    return Field(name, field_type, mode, subfields)
