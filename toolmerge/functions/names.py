"""Names of pictures and classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def image_base_name(origin: Column) -> Column:
    """Text after the last ``/`` of a URI, for any scheme; nothing is decoded."""
    return F.substring_index(origin, "/", -1)


def image_label(image_name: Column) -> Column:
    """A library picture's name with ``_`` turned into spaces."""
    return F.translate(image_name, "_", " ")


def texts_in_language(names: Column, language: str) -> Column:
    """``string_value`` of every entry whose ``language`` equals the code exactly.

    ``names`` is a ``struct<string_with_language: array<struct<language,
    string_value>>>``; a NULL struct or list gives NULL, no match an empty array.
    """
    entries = names.getField("string_with_language")
    return F.transform(F.filter(entries, lambda e: e.getField("language") == F.lit(language)),
                       lambda e: e.getField("string_value"))


def bracketed_list(texts: Column) -> Column:
    """``[a, b]`` rendering of an array of texts (NULL elements as ``null``)."""
    return F.concat(F.lit("["), F.array_join(texts, ", ", "null"), F.lit("]"))


def joined_without_brackets(texts: Column) -> Column:
    """Texts joined by ``, `` with every square bracket removed."""
    return F.translate(F.array_join(texts, ", ", "null"), "[]", "")
