"""A table that grows by small steps and is merged when it is read.

Each step appends only its own rows, so what a step writes follows the size of the delivery
and not that of the table.  ``merge`` turns all appended rows into the current ones, for
example by keeping each product's newest.  After ``whole_every`` steps the merged rows are
written once as a new start, which bounds what a reader has to merge.

A step counts once it is in the commit log.  One that stopped half-way is ignored by readers, and
doing it again overwrites it, so reruns neither lose nor double rows.  Rows before the newest
start are never read again; their folders can be deleted by age.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: The step that a row was appended in, for ``merge``.
STEP = "_step"

_LOG = "step bigint, whole boolean"


class MergedTable:
    """Rows appended by numbered steps below ``root``; one object is the table's single writer."""

    def __init__(
        self, spark: SparkSession, root: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], whole_every: int = 16
    ):
        self.spark, self.root, self.schema, self.merge, self.whole_every = spark, root.rstrip("/"), schema, merge, whole_every
        self._log: set[tuple[int, bool]] | None = None

    def _commits(self) -> set[tuple[int, bool]]:
        if self._log is None:
            try:
                self._log = {tuple(r) for r in self.spark.read.schema(_LOG).parquet(f"{self.root}/commits").collect()}
            except AnalysisException:  # nothing committed yet
                self._log = set()
        return self._log

    def committed(self) -> list[int]:
        """The numbers of the committed steps, ascending."""
        return sorted({step for step, _ in self._commits()})

    def _write(self, rows: DataFrame, step: int, whole: bool) -> None:
        folder = "whole" if whole else "steps"
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/{folder}/{STEP}={step}")
        self.spark.createDataFrame([(step, whole)], _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        self._commits().add((step, whole))

    def commit(self, rows: DataFrame, step: int) -> None:
        """Append ``rows`` as ``step``; a committed step stays as it is."""
        if step in self.committed():
            return
        self._write(rows, step, whole=False)
        start = max((s for s, whole in self._commits() if whole), default=-1)
        if sum(s > start for s in self.committed()) >= self.whole_every:
            self._write(self.read(), step, whole=True)

    def _folders(self, folder: str, steps: list[int]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(STEP, T.LongType())])
        if not steps:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/{folder}/{STEP}={s}" for s in steps]
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{folder}").parquet(*paths)

    def step(self, step: int) -> DataFrame:
        """The rows that one step appended."""
        return self._folders("steps", [step]).drop(STEP)

    def read(self) -> DataFrame:
        """The current rows."""
        start = max((s for s, whole in self._commits() if whole), default=-1)
        later = self._folders("steps", [s for s, whole in sorted(self._commits()) if s > start and not whole])
        rows = self._folders("whole", [start]).unionByName(later) if start >= 0 else later
        return self.merge(rows).select(*self.schema.fieldNames())
