"""The class hierarchy: names by language, ancestry chains and subtree counts.

Ancestry is resolved by repeated joins of the frontier with the parent links,
one level per round, until every chain has stopped.  Each round's result is
written to the shared scratch folder so the plan stays short and a
lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolmerge.session import stored

STATUS_OK = "ok"
STATUS_ORPHAN = "orphan"
STATUS_CYCLE = "cycle"


def class_names_by_language(classes: DataFrame) -> DataFrame:
    """One row per name entry of every class, for both name kinds and any language."""

    def entries(kind: str, column: str) -> DataFrame:
        return classes.select(
            "id",
            F.lit(kind).alias("name_kind"),
            F.posexplode(F.col(column).getField("string_with_language")).alias("position", "e"),
        ).select(
            "id",
            "name_kind",
            F.col("position").cast("int").alias("position"),
            F.col("e.language").alias("language"),
            F.col("e.string_value").alias("string_value"),
        )

    return entries("node", "node_name").unionByName(entries("preferred", "preferred_name"))


def class_ancestry(classes: DataFrame) -> DataFrame:
    """Each class's chain of parents up to its root, with orphans and cycles flagged.

    ``path`` starts with the class id and appends parents while they exist;
    it stops at a NULL parent (``ok``), a parent that names no class
    (``orphan``) or a parent already on the path (``cycle``).
    """
    links = classes.select(F.col("id").alias("_pid"), F.col("parent_id").alias("_next_parent"))
    state = classes.select(
        "id",
        F.array(F.col("id")).alias("path"),
        F.col("parent_id").alias("next"),
        F.when(F.col("parent_id").isNull(), F.lit(STATUS_OK)).alias("status"),
    )
    while True:
        active = state.where(F.col("status").isNull())
        done = state.where(F.col("status").isNotNull())
        stepped = active.join(links, active["next"] == links["_pid"], "left")
        status = (
            F.when(F.col("_pid").isNull(), F.lit(STATUS_ORPHAN))
            .when(F.array_contains("path", F.col("next")), F.lit(STATUS_CYCLE))
            .when(F.col("_next_parent").isNull(), F.lit(STATUS_OK))
        )
        grows = F.col("_pid").isNotNull() & ~F.array_contains("path", F.col("next"))
        stepped = stepped.select(
            "id",
            F.when(grows, F.concat("path", F.array(F.col("next")))).otherwise(F.col("path")).alias("path"),
            F.when(grows, F.col("_next_parent")).otherwise(F.col("next")).alias("next"),
            status.alias("status"),
        )
        state = stored(done.unionByName(stepped), "ancestry")
        if state.where(F.col("status").isNull()).isEmpty():
            break
    return state.select(
        "id",
        F.element_at("path", -1).alias("root_id"),
        (F.size("path") - 1).cast("int").alias("depth"),
        "path",
        "status",
    )


def class_subtree_counts(classes: DataFrame, products: DataFrame) -> DataFrame:
    """Products in each class and in all classes below it.

    ``products`` holds one row per product with ``gtc_generic_class_id``.  They
    are counted per class first (a map-side combined aggregate, so a class
    holding a tenth of all products costs one row), and those counts are
    spread to every class on the counted class's ancestry path.
    """
    own = products.groupBy(F.col("gtc_generic_class_id").alias("id")).agg(F.count(F.lit(1)).alias("own_products"))
    ancestry = class_ancestry(classes).select("id", F.explode(F.array_distinct("path")).alias("ancestor"))
    spread = (
        ancestry.join(own, "id")
        .groupBy(F.col("ancestor").alias("id"))
        .agg(F.sum("own_products").alias("subtree_products"))
    )
    return (
        classes.select("id")
        .join(own, "id", "left")
        .join(spread, "id", "left")
        .select(
            "id",
            F.coalesce("own_products", F.lit(0)).cast("bigint").alias("own_products"),
            F.coalesce("subtree_products", F.lit(0)).cast("bigint").alias("subtree_products"),
        )
    )
