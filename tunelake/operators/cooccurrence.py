"""Exact top-N co-occurrence counts, without exploding large groups into item pairs.

Small groups are counted pairwise, at a bounded cost per row. Large groups are processed in tiers of
similar size. Within a tier, items in exactly the same groups of that size and above form an
equivalence class, and classes are paired instead of items. A very large group is therefore split
into classes only by other very large groups, however many smaller groups overlap it.

A partner that shares no group in a tier with an item can be in the item's top N only if it already
ranks there on the larger groups alone. Each tier therefore only passes a top-N list to the next
smaller tier and serves pair count lookups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.values import all_not_null, set_fingerprint
from tunelake.operators.joins import lookup_join
from tunelake.operators.ranking import top_per_group
from tunelake.operators.skew import repartition_for_fanout
from tunelake.workspace import materialize, tidy

LARGE_GROUP_THRESHOLD = 200


@tidy
def top_partners(
    members: DataFrame, top: int, large_group: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Return each item's `top` co-occurring items, ranked by the number of `shared` groups.

    `members` must contain distinct (`group`, `item`) rows. A partner, `other`, must share at least
    two groups with the item. Ties are broken by `other` in ascending order.
    """
    members = materialize(members.filter(all_not_null("group")))
    group_sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    large_groups = materialize(group_sizes.filter(F.col("size") > large_group))
    if large_groups.isEmpty():
        both_directions = F.stack(F.lit(2), "item", "other", "other", "item").alias(
            "item", "other"
        )
        return _get_top_pairs(
            _count_pairs(members).select(both_directions, "shared"), top
        )

    large_members = materialize(lookup_join(members, large_groups, ["group"]))
    # Request one extra partner, since the results may include self-pairs.
    tier = _Tier.above(large_group, large_members, top + 1)
    pair_counts = _count_pairs(lookup_join(members, large_groups, ["group"], "anti"))
    totals = tier.added_to(pair_counts, members.selectExpr("item", "item AS other"))
    # Scan each direction separately so that a task sorts no more rows than it reads.
    symmetric_pairs = totals.unionByName(totals.toDF("other", "item", "shared"))
    # These counts already include the large groups, so pairs outside the top N are safe to prune.
    top_pairs = _get_top_pairs(symmetric_pairs, top).drop("position")
    return _get_top_pairs(
        _deduplicate_pairs(top_pairs.unionByName(tier.best_partners())), top
    )


def _count_pairs(members: DataFrame) -> DataFrame:
    """Count the `shared` groups of each pair, returning it once with `item` < `other`."""
    groups = members.groupBy("group").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    remaining_items = F.slice("items", F.col("index") + 2, F.size("items"))
    return (
        groups.select("items", F.posexplode("items").alias("index", "item"))
        .select("item", F.explode(remaining_items).alias("other"))
        .groupBy("item", "other")
        .agg(F.count("*").alias("shared"))
    )


def _get_top_pairs(pairs: DataFrame, top: int) -> DataFrame:
    partners = pairs.filter("shared >= 2 AND item != other")
    return top_per_group(partners, ["item"], [F.desc("shared"), "other"], top)


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item", "other").agg(F.max("shared").alias("shared"))


class _Tier:
    """Groups up to twice the size of the smallest one, linked to the next tier of larger groups.

    An equivalence class is identified by its smallest item, so class pairs are also item pairs.
    """

    @classmethod
    def above(cls, size: int, members: DataFrame, top: int) -> "_Tier | None":
        large_members = members.filter(F.col("size") > size)
        (min_size,) = large_members.agg(F.min("size")).first()
        return min_size and cls(large_members, 2 * min_size, top)

    def __init__(self, members: DataFrame, max_size: int, top: int):
        self._top = top
        self._larger = _Tier.above(max_size, members, top)
        items = materialize(
            members.groupBy("item").agg(set_fingerprint("group").alias("groups"))
        )
        classes = items.groupBy("groups").agg(F.min("item").alias("class"))
        self._classes = materialize(
            lookup_join(items, classes, ["groups"]).select("item", "class")
        )

        tier_members = members.filter(F.col("size") <= max_size)
        representatives = self._classes.filter("item = class")
        class_groups = materialize(
            lookup_join(tier_members, representatives, ["item"], "semi").select(
                "group", "item"
            )
        )
        pairs = lookup_join(
            repartition_for_fanout(class_groups, "item"),
            class_groups.toDF("group", "other"),
            ["group"],
            "inner",
            class_groups,
        )
        self._pairs = materialize(
            pairs.groupBy("item", "other").agg(F.count("*").alias("shared"))
        )

    def added_to(
        self, pairs: DataFrame, keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Add the co-occurrences from this tier and all larger tiers to each pair's `shared` count.

        A pair with only one co-occurrence is dropped if either item is absent from these tiers.
        If `pairs` is not materialized, pass `keys_from` as the DataFrame to scan for hot keys.
        """
        keys_from = keys_from or pairs
        has_min_support = F.col("shared") >= 2
        classified = lookup_join(pairs, self._classes, ["item"], "left", keys_from)
        classified = classified.filter(has_min_support | all_not_null("class"))
        other_classes = self._classes.toDF("other", "other_class")
        classified = lookup_join(
            classified, other_classes, ["other"], "left", keys_from
        )
        classified = materialize(
            classified.filter(has_min_support | all_not_null("other_class"))
        )
        class_counts = self._pairs.toDF("class", "other_class", "more")
        joined = lookup_join(classified, class_counts, ["class", "other_class"], "left")
        totals = joined.selectExpr(
            "item", "other", "shared + coalesce(more, 0) AS shared"
        )
        return self._larger.added_to(totals) if self._larger else totals

    def best_partners(self) -> DataFrame:
        """Return each item's top partners across this tier and all larger tiers."""

        def select_top(pairs: DataFrame) -> DataFrame:
            ranked = top_per_group(
                pairs, ["item"], [F.desc("shared"), "other"], self._top
            )
            return materialize(ranked.select("item", "other", "shared"))

        totals = self._larger.added_to(self._pairs) if self._larger else self._pairs
        top_classes = select_top(totals).toDF("item", "class", "shared")
        top_items = top_per_group(
            self._classes.toDF("other", "class"), ["class"], ["other"], self._top
        )
        partners = lookup_join(top_classes, top_items, ["class"]).select(
            "item", "other", "shared"
        )
        if self._larger:
            representatives = self._classes.filter("item = class")
            larger_tier_pairs = self._larger.best_partners().join(
                representatives, "item", "semi"
            )
            partners = _deduplicate_pairs(partners.unionByName(larger_tier_pairs))
        class_partners = select_top(partners).toDF("class", "other", "shared")
        return lookup_join(self._classes, class_partners, ["class"]).drop("class")
