"""Re-identification risk (k-anonymity) of the quasi-identifiers that remain in silver."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.values import all_not_null
from tunelake.operators.ranking import top_per_group

ATTRIBUTE_SETS = {
    "place": ("state", "city"),
    "person": ("state", "city", "gender", "level"),
    "device": ("state", "city", "gender", "level", "userAgent"),
    "all": ("state", "city", "gender", "level", "userAgent", "registration"),
}


def reidentification_risk(
    events: DataFrame,
    attribute_sets: Mapping[str, Sequence[str]] = ATTRIBUTE_SETS,
    min_class_size: int = 5,
) -> DataFrame:
    """Count users who are unique or in a class smaller than `min_class_size`, per attribute set.

    An equivalence class holds the users who share a combination of the set's values. Its exact
    size only matters below `min_class_size`, so each class is capped at that many users.
    """
    attributes = list(
        dict.fromkeys(name for names in attribute_sets.values() for name in names)
    )
    user_attributes = events.filter(all_not_null("userId")).select(
        "userId", *attributes
    )
    exploded_sets = F.explode(F.lit(list(attribute_sets))).alias("attribute_set")

    def mask_unless_in_set(name: str) -> Column:
        set_labels = [label for label, names in attribute_sets.items() if name in names]
        return F.when(F.col("attribute_set").isin(set_labels), F.col(name))

    members = (
        user_attributes.distinct()
        .select("*", exploded_sets)
        .withColumns({name: mask_unless_in_set(name) for name in attributes})
        .distinct()
    )
    class_keys = ["attribute_set", *attributes]
    capped_members = top_per_group(
        members, class_keys, ["userId"], min_class_size
    ).withColumn("size", F.count("*").over(Window.partitionBy(*class_keys)))
    counts = (
        capped_members.groupBy("attribute_set", "userId")
        .agg(
            F.count_if(F.col("position") == 1).alias("leads"),
            F.count_if(F.col("size") == 1).alias("alone"),
            F.min("size").alias("smallest"),
        )
        .groupBy("attribute_set")
        .agg(
            F.sum("leads").alias("classes"),
            F.sum("alone").alias("single_classes"),
            F.count_if(F.col("smallest") == 1).alias("singled_out_users"),
            F.count_if(F.col("smallest") < min_class_size).alias("exposed_users"),
        )
    )
    totals = user_attributes.agg(F.count_distinct("userId").alias("users")).select(
        exploded_sets, "users"
    )
    return (
        totals.join(counts, "attribute_set", "left")
        .fillna(0)
        .select(*counts.columns, "users")
    )
