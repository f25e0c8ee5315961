"""Stream assortment deliveries into a table of each product's newest version.

Deliveries land as files (one per delivery, in the landed item shape) and
are read as a file stream.  Each micro-batch appends its newest row per product to a
:class:`MergedTable`, and reading the table keeps the newest of those by :func:`latest_items`.  The
winner depends only on the rows' content (change timestamp, delivery time,
source file), never on arrival order: a late delivery of an older version
cannot win, and copies collapse.  Progress lives in the stream's checkpoint
and batches are numbered, so a restarted batch is neither lost nor doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from toolmerge.operators.assortment import latest_items
from toolmerge.schemas import ASSORTMENT_ITEMS
from toolmerge.sinks.merged import MergedTable


def newest_items_table(spark: SparkSession, table_root: str) -> MergedTable:
    """The stored table of newest items."""
    return MergedTable(spark, table_root, ASSORTMENT_ITEMS, latest_items)


def start_newest_items(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream from landed delivery files below ``source``."""
    reader = spark.readStream.schema(ASSORTMENT_ITEMS).option("recursiveFileLookup", "true")
    reader = reader.option("maxFileAge", "36500d")  # deliveries count however old their times are
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source)
    table = newest_items_table(spark, table_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.commit(latest_items(batch), batch_id)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def newest_items(spark: SparkSession, table_root: str) -> DataFrame:
    """The stored table's current rows."""
    return newest_items_table(spark, table_root).read()
