"""Approximate aggregations using fixed-size, mergeable sketches."""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tunelake.functions.time import event_day, event_hour, week_start
from tunelake.functions.values import all_not_null
from tunelake.operators.ranking import top_overall
from tunelake.operators.skew import lane
from tunelake.schemas import LONG, schema_of
from tunelake.sources.lake import Lake
from tunelake.workspace import materialize

# Sketches of 2^14 entries have a standard error of 0.8%.
SKETCH_LG_K = 14
# Caps the tasks aggregating one day's sessions, and thus the partial sketches one task must merge.
_SKETCHES_PER_DAY = 512


class ListenerSketches:
    """HyperLogLog sketches of listeners per day and state, mergeable unlike distinct counts."""

    def __init__(self, lake: Lake):
        schema = schema_of("state", "date_id", listens=LONG, sketch=BinaryType())
        self.table = lake.table("rollups/listener_sketches", schema)

    def store(self, listens: DataFrame) -> None:
        """Overwrite the sketches for each event date in `listens`, which must contain full days."""
        valid_listens = listens.filter(all_not_null("userId", "ts"))
        sketch = F.hll_sketch_agg("userId", SKETCH_LG_K)
        daily_sketches = (
            valid_listens.select("*", event_day(), lane())
            .groupBy("date_id", "state", "lane")
            .agg(F.count("*").alias("listens"), sketch.alias("part"))
            .groupBy("date_id", "state")
            .agg(
                F.sum("listens").alias("listens"),
                F.hll_union_agg("part").alias("sketch"),
            )
        )
        self.table.replace(daily_sketches)

    def listeners(self) -> DataFrame:
        """Return daily, weekly and all-time listen counts and estimated listeners per state."""
        periods = F.stack(
            F.lit(3),
            *(F.lit("day"), "date_id"),
            *(F.lit("week"), week_start("date_id")),
            *(F.lit("all"), F.lit(None).cast("date")),
        )
        return (
            self.table.read()
            .select(
                periods.alias("grain", "period_start"), "state", "listens", "sketch"
            )
            .groupBy("grain", "period_start", "state")
            .agg(
                F.sum("listens").alias("listens"),
                F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners"),
            )
        )


def estimate_session_length_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate session length percentiles by start date, with a rank error of at most 0.05%."""
    sessions = (
        events.filter(all_not_null("sessionId", "ts"))
        .groupBy("sessionId")
        .agg(event_day(F.min("ts")), (F.max("ts") - F.min("ts")).alias("length"))
        .repartition("date_id", F.pmod(F.hash("sessionId"), F.lit(_SKETCHES_PER_DAY)))
    )
    quantiles = F.percentile_approx(
        "length", [percentile / 100 for percentile in percentiles], 2_000
    )
    daily_stats = sessions.groupBy("date_id").agg(
        F.count("*").alias("sessions"), quantiles.alias("found")
    )
    percentile_entries = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "found"))
    exploded = daily_stats.select("*", percentile_entries.alias("percent", "length_ms"))
    return exploded.select("date_id", "percent", "sessions", "length_ms")


def find_heavy_hitter_songs(listens: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find songs with at least `min_share` of weekly listens, excluding any below 80% of that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total. It is sized
    to keep the error within 5% of `min_share`, and the reporting threshold is 90% of `min_share`.
    """
    threshold = 0.9 * min_share
    num_counters = ceil(3.5 * 20 / min_share)
    valid_listens = listens.filter(all_not_null("ts", "artist", "song"))
    song_key = F.concat(F.length("artist").cast("string"), F.lit(":"), "artist", "song")
    sketch = F.call_function("approx_top_k_accumulate", song_key, F.lit(num_counters))
    merged_sketch = F.call_function(
        "approx_top_k_combine", "sketch", F.lit(num_counters)
    )
    top_items = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(ceil(2 / threshold))
    )
    heavy_hitters = (
        valid_listens.select("*", lane())
        .groupBy(week_start(event_day()), "lane")
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("week_start")
        .agg(F.sum("rows").alias("week_listens"), merged_sketch.alias("sketch"))
        .select("week_start", "week_listens", F.inline(top_items))
        .filter(F.col("count") >= threshold * F.col("week_listens"))
    )
    parts = F.split("item", ":", 2)
    artist_length = parts[0].cast("int")
    return heavy_hitters.select(
        "week_start",
        F.left(parts[1], artist_length).alias("artist"),
        F.substr(parts[1], artist_length + 1).alias("song"),
        F.col("count").alias("listens"),
        "week_listens",
    )


def estimate_audience_overlap(listens: DataFrame, top_n: int = 50) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of the `top_n` artists."""
    valid_listens = listens.filter(all_not_null("userId", "artist"))
    top_artists = top_overall(
        valid_listens.groupBy("artist").count(), [F.desc("count"), "artist"], top_n
    )
    audiences = materialize(
        valid_listens.join(F.broadcast(top_artists), "artist")
        .select("position", "artist", "userId", lane())
        .groupBy("position", "artist", "lane")
        .agg(F.theta_sketch_agg("userId", SKETCH_LG_K).alias("sketch"))
        .groupBy("position", "artist")
        .agg(F.theta_union_agg("sketch", SKETCH_LG_K).alias("sketch"))
    )
    preceding_ranks = F.explode(F.sequence(F.lit(1), F.col("position") - 1))
    pairs = (
        audiences.filter("position > 1")
        .withColumn("rival_position", preceding_ranks)
        .join(
            audiences.toDF("rival_position", "rival", "rival_sketch"), "rival_position"
        )
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch", "rival_sketch", SKETCH_LG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch", "rival_sketch")
    )
    return pairs.select(
        F.least("artist", "rival").alias("artist_a"),
        F.greatest("artist", "rival").alias("artist_b"),
        union_size.alias("either_listeners"),
        F.least(intersection_size, union_size).alias("both_listeners"),
    )


def estimate_rollup_sizes(events: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Estimate an hourly rollup's row count as each successive dimension is added.

    This compares candidate designs in a single pass without building them.
    """
    # xxhash64 skips nulls, so hash a null indicator before each value.
    prefix_hashes = accumulate(
        dimensions,
        lambda acc, name: F.xxhash64(acc, F.isnull(name), name),
        initial=event_hour(),
    )
    exploded_keys = F.posexplode(F.array(*list(prefix_hashes)[1:])).alias(
        "index", "key"
    )
    estimated_rows = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        events.filter(all_not_null("ts"))
        .select(exploded_keys, lane())
        .groupBy((F.col("index") + 1).alias("position"), "lane")
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("key", SKETCH_LG_K).alias("sketch"),
        )
        .groupBy(
            "position",
            F.try_element_at(F.lit([*dimensions]), "position").alias("dimension"),
        )
        .agg(
            estimated_rows.alias("rollup_rows"),
            (F.sum("events") / estimated_rows).alias("events_per_row"),
        )
    )
