"""Whole-token keyword matching on descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyword_array(keywords: Sequence[str]) -> Column:
    """The keywords as a literal ``array<string>``, taken literally."""
    return F.array(*[F.lit(k) for k in keywords]).cast("array<string>")


def tokens(text: Column) -> Column:
    """Split on each single space; consecutive spaces give empty tokens."""
    return F.split(text, " ", -1)


def keyword_overlap(text: Column, keywords: Sequence[str]) -> Column:
    """Number of distinct tokens of ``text`` equal to some keyword (exact case)."""
    return F.size(F.array_intersect(tokens(text), keyword_array(keywords)))


def has_any_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """True when some whole token equals a keyword; an empty list matches nothing."""
    if not keywords:
        return F.lit(False)
    return F.arrays_overlap(tokens(text), keyword_array(keywords)) & text.isNotNull()
