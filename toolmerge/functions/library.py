"""Access to open-ended tool library entries.

An entry is read as ``map<string, variant>``: every field is kept, known or
not, without schema inference, and each value keeps its JSON type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def field(entry: Column, name: str) -> Column:
    """The raw variant of a top-level field (NULL when absent)."""
    return entry.getItem(name)


def text(entry: Column, name: str) -> Column:
    """A top-level field as text; NULL when absent or JSON null."""
    return F.try_variant_get(field(entry, name), "$", "string")


def nested(entry: Column, name: str, path: str, type_name: str) -> Column:
    """A field of a nested object, cast to ``type_name``; NULL when any part is absent."""
    return F.try_variant_get(field(entry, name), path, type_name)


def is_missing(value: Column) -> Column:
    """True when a variant is absent (SQL NULL) or a JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_empty_text(value: Column) -> Column:
    """True when a variant is the JSON string ``""``."""
    return F.coalesce(F.to_json(value) == F.lit('""'), F.lit(False))


def without_fields(entry: Column, names: Sequence[str]) -> Column:
    """The entry minus the named top-level fields (exact, case-sensitive)."""
    drop = F.array(*[F.lit(n) for n in names])
    return F.map_filter(entry, lambda k, v: ~F.array_contains(drop, k))
