"""Extraction of product facts from ISO 10303-21 ("P21") product files.

A P21 file is text: a ``HEADER`` section with a ``FILE_NAME`` clause and a
``DATA`` section of entity statements ``#n = TYPE (args);``.  Quoted strings
use ``'...'`` with ``''`` for a quote inside, and may contain ``;``.  These
functions apply patterns to whole file texts; they are not a P21 parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One quoted string token, with doubled quotes allowed inside.
QUOTED = r"'((?:[^']++|'')*+)'"

#: One entity statement, from ``#n =`` to the ``;`` that closes it; semicolons
#: inside quoted strings do not close it.
STATEMENT = r"#[0-9]+\s*=(?:[^;']++|'(?:[^']++|'')*+')*+;"

#: The header's name clause: ``/* name */ 'file.p21'``.
NAME_CLAUSE = r"/\*\s*name\s*\*/\s*'((?:[^']++|'')*+)'"

#: The header's time stamp clause: ``/* time_stamp */ '2021-01-14T13:02:47'``.
TIME_STAMP_CLAUSE = r"/\*\s*time_stamp\s*\*/\s*'((?:[^']++|'')*+)'"

#: The marker after which picture file names are listed.
PICTURE_MARKER = "'product_picture'"

#: A plain number of digits with at most one dot and at least one digit.
PLAIN_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"

#: A decimal number with optional sign and exponent.
ANY_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _lit(pattern: str) -> Column:
    return F.lit(pattern)


def declared_file_name(content: Column) -> Column:
    """Text of the first ``/* name */ '...'`` clause, or ``""`` without one."""
    return F.regexp_extract(content, NAME_CLAUSE, 1)


def declared_time_stamp(content: Column) -> Column:
    """Text of the first ``/* time_stamp */ '...'`` clause, or NULL."""
    value = F.regexp_extract(content, TIME_STAMP_CLAUSE, 1)
    return F.when(F.regexp_like(content, _lit(TIME_STAMP_CLAUSE)), value)


def picture_names(content: Column) -> Column:
    """Distinct quoted ``.jpg`` names after the first ``'product_picture'``.

    Names keep their order of first appearance; a file without the marker or
    without names gives an empty array.
    """
    at = F.instr(content, PICTURE_MARKER)
    tail = F.when(at > 0, content.substr(at + len(PICTURE_MARKER), F.length(content)))
    tokens = F.regexp_extract_all(tail, _lit(QUOTED), 1)
    jpgs = F.filter(tokens, lambda t: t.endswith(".jpg"))
    return F.coalesce(F.array_distinct(jpgs), F.array().cast("array<string>"))


def statements(content: Column) -> Column:
    """All entity statements of a file, in file order, as texts."""
    return F.regexp_extract_all(content, _lit(STATEMENT), 0)


def first_statement_mentioning(content: Column, label: str) -> Column:
    """The first statement whose text contains ``label`` (case-sensitive)."""
    found = F.filter(statements(content), lambda s: F.instr(s, label) > 0)
    return F.get(found, 0)


def last_quoted(statement: Column) -> Column:
    """The last quoted field of a statement, without quotes; NULL if none."""
    fields = F.regexp_extract_all(statement, _lit(QUOTED), 1)
    return F.get(fields, F.size(fields) - 1)


def first_quoted(statement: Column) -> Column:
    """The first quoted field of a statement, without quotes; NULL if none."""
    return F.get(F.regexp_extract_all(statement, _lit(QUOTED), 1), 0)


def plain_number(text: Column) -> Column:
    """The catalog's strict rule: digits with at most one dot, else NULL."""
    return F.when(F.regexp_like(text, _lit(PLAIN_NUMBER)), text.try_cast("double"))


def any_number(text: Column) -> Column:
    """A decimal number with optional sign and exponent, else NULL."""
    return F.when(F.regexp_like(text, _lit(ANY_NUMBER)), text.try_cast("double"))


def labelled_value_text(content: Column, label: str) -> Column:
    """Quoted value of the first statement mentioning ``label``."""
    return last_quoted(first_statement_mentioning(content, label))
