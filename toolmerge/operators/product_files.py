"""Facts extracted from the P21 product file corpus.

All work is per file (one row each), so extraction is a narrow, shuffle-free
projection; only the newest-issue selection groups by declared name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolmerge.functions import p21
from toolmerge.functions.timestamps import iso_utc

BODY_DIAMETER = "body diameter"
BODY_LENGTH = "body length"

#: A statement's entity number.
ENTITY = r"^#([0-9]+)"

#: Statements of the two entity types the property extraction reads.
NUMERICAL_STATEMENT = r"^#[0-9]+\s*=\s*NUMERICAL_VALUE\s*\("
UNIT_STATEMENT = r"^#[0-9]+\s*=\s*UNIT\s*\("

#: The third argument of ``NUMERICAL_VALUE ('label', x, #unit, 'value')``.
UNIT_REFERENCE = r"^#[0-9]+\s*=\s*NUMERICAL_VALUE\s*\(\s*'(?:[^']++|'')*+'\s*,\s*[^,]*?\s*,\s*([^,]*?)\s*,"


def _mentions(label: str, exact: bool):
    """Statement test: contains ``label`` anywhere, or (exact) has it as its first quoted field."""
    if exact:
        return lambda s: p21.first_quoted(s) == F.lit(label)
    return lambda s: F.instr(s, label) > 0


def _with_facts(files: DataFrame, *keep: str, exact: bool = False) -> DataFrame:
    """Facts of each file, every expensive value computed once.

    The statement list is extracted once and reused for both sizes; each
    step is its own projection, so the optimizer does not inline and repeat
    the regular expressions.
    """
    content = F.col("content")
    read_number = p21.any_number if exact else p21.plain_number
    staged = files.select(
        *keep,
        p21.declared_file_name(content).alias("p21_file_name"),
        p21.picture_names(content).alias("picture_names"),
        p21.statements(content).alias("_stmts"),
    )
    staged = staged.select(
        *keep, "p21_file_name", "picture_names",
        F.get(F.filter("_stmts", _mentions(BODY_DIAMETER, exact)), 0).alias("_d"),
        F.get(F.filter("_stmts", _mentions(BODY_LENGTH, exact)), 0).alias("_l"),
    )
    staged = staged.select(
        *keep, "p21_file_name", "picture_names",
        F.regexp_extract_all("_d", F.lit(p21.QUOTED), 1).alias("_dq"),
        F.regexp_extract_all("_l", F.lit(p21.QUOTED), 1).alias("_lq"),
    )
    staged = staged.select(
        *keep, "p21_file_name", "picture_names",
        F.get("_dq", F.size("_dq") - 1).alias("_dt"),
        F.get("_lq", F.size("_lq") - 1).alias("_lt"),
    )
    return staged.select(
        *keep, "p21_file_name", "picture_names",
        read_number(F.col("_dt")).alias("body_diameter"),
        read_number(F.col("_lt")).alias("body_length"),
    )


def product_facts(files: DataFrame, exact: bool = False) -> DataFrame:
    """One row per file: declared name, picture names, body diameter and length.

    The diameter and length come from the first statement mentioning them
    (stepped tools list several; the first in the file wins) and follow the
    strict digits-and-dots rule.  With ``exact`` the label must be the
    statement's whole first quoted field (so ``chamfer body length`` is not a
    body length) and values may carry a sign or an exponent.
    """
    return _with_facts(files, "path", exact=exact)


def labelled_value(files: DataFrame, label: str, value_name: str) -> DataFrame:
    """``(path, value_text, <value_name>)`` of the first statement mentioning ``label``."""
    text = p21.labelled_value_text(F.col("content"), label)
    return files.select("path", text.alias("value_text")).select(
        "path", "value_text", p21.plain_number(F.col("value_text")).alias(value_name)
    )


def timed_facts(files: DataFrame, *keep: str) -> DataFrame:
    """Facts of files with a declared name, with the times that order re-issues and the columns ``keep``.

    ``file_time`` is the header's time stamp read as UTC (NULL when absent or
    unreadable); ``modified_at`` the file's modification time.
    """
    stamped = files.select(
        "path", "modified_at", "content", *keep,
        iso_utc(p21.declared_time_stamp(F.col("content"))).alias("file_time"),
    )
    facts = _with_facts(stamped, "path", "modified_at", "file_time", *keep)
    return facts.where(F.col("p21_file_name") != F.lit(""))


def issue_order() -> Column:
    """A key that is greatest for a name's newest file; see :func:`newest_per_name`."""
    return F.struct("file_time", "modified_at", "path")


def newest_per_name(timed: DataFrame) -> DataFrame:
    """The newest issue per declared name among :func:`timed_facts` rows.

    Newest is the latest header time stamp (NULL earliest), then the later
    modification time, then the greater path; one ``max_by`` aggregate per
    name picks it, combining map-side.
    """
    columns = timed.columns
    picked = timed.groupBy(F.col("p21_file_name").alias("_name")).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), issue_order()).alias("_row")
    )
    return picked.select(*[F.col("_row").getField(c).alias(c) for c in columns])


def latest_product_facts(files: DataFrame) -> DataFrame:
    """The newest issue of each declared product file name.

    Files without a name clause take no part.
    """
    return newest_per_name(timed_facts(files)).select(
        "p21_file_name", "path", "file_time", "picture_names", "body_diameter", "body_length"
    )


def numeric_properties(files: DataFrame, strict: bool = False, *keep: str) -> DataFrame:
    """Every ``NUMERICAL_VALUE`` statement of every file, one row each, with the columns ``keep``.

    ``keep`` may name ``position``, the statement's place among those of its file.

    ``unit`` resolves the third argument against the file's own ``UNIT``
    statements, looked up inside the file's row, so no shuffle is needed.
    ``value`` reads the quoted value in any decimal notation, or by the strict
    digits-and-dots rule when ``strict`` is set.
    """
    stmts = p21.statements(F.col("content"))
    per_file = files.select("path", stmts.alias("stmts")).select(
        "path",
        F.transform(
            F.filter("stmts", lambda s: F.regexp_like(s, F.lit(UNIT_STATEMENT))),
            lambda s: F.struct(
                F.regexp_extract(s, ENTITY, 1).cast("bigint").alias("entity"),
                p21.first_quoted(s).alias("unit"),
            ),
        ).alias("units"),
        F.filter("stmts", lambda s: F.regexp_like(s, F.lit(NUMERICAL_STATEMENT))).alias("values"),
    )
    exploded = per_file.select("path", "units", F.posexplode("values").alias("position", "s")).select(
        "path",
        "position",
        "units",
        F.regexp_extract("s", ENTITY, 1).cast("bigint").alias("entity"),
        F.regexp_extract_all("s", F.lit(p21.QUOTED), 1).alias("quoted"),
        F.regexp_extract("s", UNIT_REFERENCE, 1).alias("unit_ref"),
    )
    unit_id = F.when(
        F.regexp_like("unit_ref", F.lit(r"^#[0-9]+$")), F.substring("unit_ref", 2, 1 << 30).cast("bigint")
    )
    unit = F.get(F.filter("units", lambda u: u.getField("entity") == unit_id), 0).getField("unit")
    reader = p21.plain_number if strict else p21.any_number
    out = exploded.select(
        "path",
        "entity",
        F.get("quoted", 0).alias("label"),
        unit.alias("unit"),
        F.get("quoted", F.size("quoted") - 1).alias("value_text"),
        *keep,
    )
    return out.withColumn("value", reader(F.col("value_text")))


def stepped_tools(files: DataFrame) -> DataFrame:
    """Files declaring several body diameters, with all of them in file order."""
    # A cheap substring test first; the exact label check only on what passes.
    mentions = F.filter(p21.statements(F.col("content")), lambda s: F.instr(s, BODY_DIAMETER) > 0)
    diam = F.filter(
        mentions,
        lambda s: F.regexp_like(s, F.lit(NUMERICAL_STATEMENT)) & (p21.first_quoted(s) == F.lit(BODY_DIAMETER)),
    )
    values = F.transform(diam, lambda s: p21.plain_number(p21.last_quoted(s)))
    df = files.select(
        "path",
        p21.declared_file_name(F.col("content")).alias("p21_file_name"),
        values.alias("diameters"),
    ).where(F.size("diameters") >= 2)
    first = F.get(F.col("diameters"), 0)
    later_larger = F.exists(F.slice("diameters", 2, 1 << 30), lambda v: F.coalesce(v > first, F.lit(False)))
    return df.select(
        "path",
        "p21_file_name",
        F.size("diameters").alias("step_count"),
        "diameters",
        (first.isNotNull() & ~later_larger).alias("first_is_largest"),
    )
