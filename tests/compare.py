"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

from pyspark.sql import DataFrame, Row

JSON_COLUMNS = {"additional_info"}


def _json(value):
    def clean(v):
        if isinstance(v, dict):
            return {k: clean(x) for k, x in v.items() if x is not None}
        if isinstance(v, list):
            return [clean(x) for x in v]
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return float(v)
        return v

    return json.dumps(clean(json.loads(value)), sort_keys=True)


def norm(value, column: str = ""):
    if value is None:
        return None
    if column in JSON_COLUMNS and isinstance(value, str):
        return _json(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.12g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df: DataFrame, columns: list[str]) -> Counter:
    return Counter(tuple(norm(r[c], c) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(row[i], columns[j]) for j, i in enumerate(idx)) for row in rel.fetchall())


def assert_same(actual: Counter, expected: Counter, limit: int = 5) -> None:
    if actual == expected:
        return
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    raise AssertionError(
        f"rows differ: {sum(actual.values())} actual vs {sum(expected.values())} expected\n"
        f"missing: {missing}\nunexpected: {extra}"
    )
