"""Session analytics: summaries, page transitions and song skip rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.time import SECOND_MS
from tunelake.functions.values import nulls_last_key, all_not_null
from tunelake.operators.joins import lookup_join
from tunelake.operators.sequences import with_next_row
from tunelake.operators.skew import HotKeys
from tunelake.operators.walks import compute_hitting_probabilities
from tunelake.workspace import materialize, tidy


def summarize_sessions(page_views: DataFrame) -> DataFrame:
    """Return each session's user, time range, request counts, and entry and exit pages."""
    requests = (
        page_views.filter(all_not_null("sessionId", "ts"))
        .groupBy("sessionId", "ts", "itemInSession", "page")
        .agg(F.min("userId").alias("userId"))
    )
    sort_key = nulls_last_key("ts", "itemInSession", "page")
    return requests.groupBy("sessionId").agg(
        F.min("userId").alias("userId"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("requests"),
        F.count_if(F.col("page") == "NextSong").alias("song_requests"),
        F.min(sort_key)["page"].alias("entry_page"),
        F.max(sort_key)["page"].alias("exit_page"),
    )


@tidy
def page_moves(page_views: DataFrame) -> DataFrame:
    """Compute the count, probability and mean dwell time of each page transition.

    A null `to_page` marks the end of a session.
    """
    requests = page_views.filter(all_not_null("sessionId", "ts", "page"))
    requests = requests.select("sessionId", "ts", "itemInSession", "page")
    order_by = ["ts", F.asc_nulls_last("itemInSession"), "page"]
    transitions = materialize(
        with_next_row(requests, ["sessionId"], order_by)
        .groupBy(F.col("page").alias("from_page"), F.col("next.page").alias("to_page"))
        .agg(
            F.count("*").alias("transitions"),
            (F.avg(F.col("next.ts") - F.col("ts")) / SECOND_MS).alias("mean_seconds"),
        )
    )
    outgoing_totals = transitions.groupBy("from_page").agg(
        F.sum("transitions").alias("leaving")
    )
    return lookup_join(transitions, outgoing_totals, ["from_page"]).select(
        "from_page",
        "to_page",
        "transitions",
        (F.col("transitions") / F.col("leaving")).alias("probability"),
        "mean_seconds",
    )


@tidy
def upgrade_chances(page_views: DataFrame, goal: str = "Submit Upgrade") -> DataFrame:
    """Estimate each page's probability of reaching `goal` before exit, using a Markov chain."""
    transitions = page_moves(page_views)
    pages = transitions.groupBy(F.col("from_page").alias("page")).agg(
        F.sum("transitions").alias("moves")
    )
    edges = transitions.filter(all_not_null("to_page")).select(
        "from_page", "to_page", "probability"
    )
    probabilities = compute_hitting_probabilities(edges, goal).toDF(
        "page", "upgrade_chance"
    )
    return pages.join(probabilities, "page", "left").fillna({"upgrade_chance": 0.0})


def compute_skip_rates(listens: DataFrame) -> DataFrame:
    """Compute the skip rate for each song.

    A listen counts as skipped if the session's next song starts before its halfway point.
    """
    listen_cols = ["ts", "artist", "song", "duration"]
    valid_listens = listens.filter(all_not_null("sessionId", "ts")).select(
        "sessionId", *listen_cols
    )
    # When timestamps tie, only the last row has the next start time, so propagate it to the others.
    pairs = with_next_row(valid_listens, ["sessionId"], listen_cols)
    tie_keys = ["sessionId", "ts"]
    if HotKeys(valid_listens, tie_keys):
        next_starts = pairs.filter("next.ts > ts").select(
            *tie_keys, F.col("next.ts").alias("next_start")
        )
        pairs = lookup_join(pairs, next_starts, tie_keys, keys_from=valid_listens)
    else:
        pairs = pairs.withColumn(
            "next_start", F.max("next.ts").over(Window.partitionBy(*tie_keys))
        )
    is_skipped = F.col("gap_ms") < F.col("duration") * (SECOND_MS / 2)
    return (
        pairs.withColumn("gap_ms", F.col("next_start") - F.col("ts"))
        .filter(
            all_not_null("artist", "song")
            & (F.col("gap_ms") > 0)
            & (F.col("duration") > 0)
        )
        .groupBy("artist", "song")
        .agg(F.count("*").alias("judged"), F.count_if(is_skipped).alias("skips"))
        .withColumn("skip_rate", F.col("skips") / F.col("judged"))
    )
