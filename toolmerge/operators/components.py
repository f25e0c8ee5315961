"""Connected components of a bipartite graph of members and shared keys.

Used to group product files into families linked by shared picture names.
Labels are propagated by alternating minimum aggregations (member -> key ->
member) with a shortcut step that lets a member adopt its label's label, so
long chains collapse in logarithmically many rounds.  Aggregations combine
map-side, so a key shared by a third of all members is still one small row
per partition; each round is stored in the shared scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolmerge.session import stored


def connected_components(pairs: DataFrame, member: str, key: str) -> DataFrame:
    """``(member, group_id, group_size)``; ``group_id`` is the smallest member of the group.

    ``pairs`` links members to keys (columns ``member`` and ``key``); a
    member without keys appears with a NULL key and is a group of its own.
    The pairs are stored once, so their source is read a single time.  Labels
    only ever fall, so the rounds end by themselves.
    """
    given = pairs.select(F.col(member).alias("m"), F.col(key).alias("k")).distinct()
    given = stored(given, "component-pairs")
    links = given.where(F.col("k").isNotNull())
    labels = given.select("m").distinct().select("m", F.col("m").alias("label"))
    while True:
        key_label = links.join(labels, "m").groupBy("k").agg(F.min("label").alias("label"))
        via_keys = links.join(key_label, "k").groupBy("m").agg(F.min("label").alias("label"))
        merged = labels.unionByName(via_keys).groupBy("m").agg(F.min("label").alias("label"))
        # Shortcut: adopt the label of one's label, which is itself a member.
        parent = merged.select(F.col("m").alias("label"), F.col("label").alias("label_of_label"))
        jumped = merged.join(parent, "label", "left").select(
            "m", F.least("label", F.coalesce("label_of_label", "label")).alias("label")
        )
        jumped = stored(jumped, "component-labels")
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "m").where(F.col("label") != F.col("old"))
        settled = changed.isEmpty()
        labels = jumped
        if settled:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("m").alias(member), F.col("label").alias("group_id"), F.col("group_size").cast("bigint")
    )
