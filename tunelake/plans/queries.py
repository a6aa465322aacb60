"""Run each batch job on a full snapshot in a fresh lake and read the results back from storage."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.values import all_not_null
from tunelake.kinds import (
    AUTH,
    KINDS,
    LISTEN,
    PAGE_VIEW,
    SONG_ATTRIBUTES,
    STATUS_CHANGE,
    EventKind,
)
from tunelake.plans.adoption import import_bronze
from tunelake.plans.compaction import compact, file_inventory
from tunelake.plans.dedupe import store_deduplicated
from tunelake.plans.erasure import erase_cancelled
from tunelake.plans.profiles import UserProfiles
from tunelake.plans.restatement import restate
from tunelake.plans.specs import RollupSpec, build_from_spec
from tunelake.plans.star import ListenStar
from tunelake.plans.subscriptions import SubscriptionHistory
from tunelake.replay import Replay, split_by_arrival_day, arrival_days
from tunelake.sources.catalog import DatabaseCatalog, FolderCatalog
from tunelake.sources.snapshot import Snapshot
from tunelake.workspace import run_concurrently, materialize


def adopt_existing_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import external bronze and count silver rows by kind, arrival day, event day and state."""
    replay = Replay(spark, data_dir)
    replay.store_state_codes()
    import_bronze(replay.lake, replay.store_foreign_bronze())
    group_cols = ["arrival_day", "date_id", "stateName"]
    dfs = (
        replay.lake.silver(k).read().select(F.lit(k.name).alias("kind"), *group_cols)
        for k in KINDS
    )
    silver_df = reduce(DataFrame.union, dfs)
    return silver_df.groupBy("kind", *group_cols).agg(F.count("*").alias("row_count"))


def load_listen_star_schema(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Load the star schema in batches; return timestamped listens with song, place and device."""
    replay = Replay(spark, data_dir)
    replay.store_state_codes()
    star = ListenStar(replay.lake)
    for last_day, listens in split_by_arrival_day(replay.data.listens(), batches):
        star.load(listens, replay.data.songs(), f"through {last_day}")
    return star.read()


def rollup_from_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rollup from a spec that counts plays by hour, artist, state, level and year."""
    dimensions = {
        "artist_name": "string",
        "stateName": "string",
        "level": "string",
        "year": "float",
    }
    spec = RollupSpec("artist_hourly", "gold/listen", dimensions)
    replay = Replay(spark, data_dir)
    build_from_spec(replay.lake, spec, replay.store_gold())
    return spec.table(replay.lake).read().drop("date_id")


def dedupe_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated page views with their first arrival time and delivery count."""
    replay = Replay(spark, data_dir)
    deduplicated = store_deduplicated(
        replay.lake, PAGE_VIEW.name, replay.data.page_views()
    ).read()
    return deduplicated.select(
        "ts",
        "sessionId",
        "itemInSession",
        "userId",
        "page",
        "first_received_ts",
        "copies",
    )


def upsert_user_profiles(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Upsert profiles in arrival-day batches and return each user's latest attributes."""
    replay = Replay(spark, data_dir)
    profiles = UserProfiles(replay.lake)
    for _, page_views in split_by_arrival_day(replay.data.page_views(), batches):
        profiles.upsert(page_views)
    return profiles.read()


def subscription_history(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Merge level changes in arrival-day batches and return each user's subscription periods."""
    replay = Replay(spark, data_dir)
    history = SubscriptionHistory(replay.lake)
    for last_day, changes in split_by_arrival_day(replay.data.level_changes(), batches):
        history.merge(changes, f"through {last_day}")
    return history.read()


def compact_silver_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact silver listens and return daily statistics with file counts before and after."""
    replay = Replay(spark, data_dir)
    silver = replay.lake.silver(LISTEN)
    replay.store_silver_by_arrival_day(LISTEN)
    files_before = materialize(file_inventory(silver))
    compact(silver)
    stats = (
        silver.read()
        .groupBy("date_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count("stateName").alias("named_rows"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
            F.sum("duration").alias("total_duration"),
        )
    )
    for name, inventory in (
        ("files_before", files_before),
        ("files_after", file_inventory(silver)),
    ):
        file_counts = inventory.select("date_id", "files").toDF("day", name)
        stats = stats.join(file_counts, F.col("date_id").eqNullSafe(F.col("day"))).drop(
            "day"
        )
    return stats


def erase_cancelled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase cancelled accounts; return before/after bronze row counts by kind and arrival day."""
    replay = Replay(spark, data_dir)
    tables = dict(zip(KINDS, run_concurrently(spark, replay.store_events, KINDS)))
    return erase_cancelled(replay.lake, tables)
