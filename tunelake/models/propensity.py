"""Churn and upgrade propensity models for the week after a cutoff.

Both models train on earlier weeks whose outcome was known by the cutoff. Features come from all of
a user's page views before the start of each week, and labels from their activity during it.
`training_weeks` limits how many weeks are labeled. Rows on or after the cutoff are used only to
report the actual outcome alongside each score.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.time import DAY_MS, WEEK_MS, epoch_ms, floor_to
from tunelake.functions.values import all_not_null
from tunelake.models.linear import linear_predictor
from tunelake.workspace import materialize

RECENT_MS = 2 * WEEK_MS
TRAINING_WEEKS = 8

FEATURE_PAGES = (
    "Thumbs Up",
    "Thumbs Down",
    "Add to Playlist",
    "Upgrade",
    "Settings",
    "Error",
)
# Age at which a session's weight decays to 1/4.
_LOOKBACK_MS = 4 * WEEK_MS
# Pseudocount added to each user's total views to smooth page shares for low-activity users.
_PRIOR_VIEWS = 30
# L2 penalty expressed as a number of users, so regularization weakens as the training set grows.
_PRIOR_USERS = 40


def churn_scores(
    page_views: DataFrame, cutoff: date, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Return each recently active user's probability of a week with no visits, and the outcome."""
    users = _build_user_features(page_views, cutoff, training_weeks)
    labeled = _add_label(users, page_views, cutoff, "returned")
    labeled = labeled.withColumn("churned", ~F.col("returned"))
    return _score_users(labeled, "churned", fallback=1 / (1 + F.col("recent_days")))


def predict_upgrades(
    page_views: DataFrame,
    level_changes: DataFrame,
    cutoff: date,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Return each recently active free user's upgrade probability and the actual outcome."""
    free_users = _build_user_features(page_views, cutoff, training_weeks).filter("free")
    labeled = _add_label(
        free_users, level_changes.filter(F.col("level") == "paid"), cutoff, "upgraded"
    )
    return _score_users(
        labeled, "upgraded", fallback=F.col("recent_days") / (F.col("recent_days") + 50)
    )


def _build_user_features(
    page_views: DataFrame, cutoff: date, training_weeks: int
) -> DataFrame:
    """Build point-in-time features at each `weeks_back` for users who were recently active then."""
    cutoff_ms = epoch_ms(cutoff)
    pages = {f"page_{index}": page for index, page in enumerate(FEATURE_PAGES)}
    sessions = (
        page_views.filter(all_not_null("userId") & (F.col("ts") < cutoff_ms))
        .groupBy("userId", floor_to("ts", DAY_MS).alias("day"), "sessionId")
        .agg(
            F.count("*").alias("views"),
            F.max("ts").alias("last_ts"),
            F.max(F.when(F.col("level") == "free", F.col("ts"))).alias("last_free_ts"),
            F.min("registration").alias("registration"),
            F.count_if(F.col("page") == "Cancel Account").alias("cancels"),
            *(
                F.count_if(F.col("page") == page).alias(name)
                for name, page in pages.items()
            ),
        )
    )

    as_of_ms = cutoff_ms - F.col("weeks_back").cast("long") * WEEK_MS
    is_recent = F.col("day") >= as_of_ms - RECENT_MS
    total_views = F.sum("views")
    recent_views = F.sum(F.when(is_recent, F.col("views")))
    # The set holds at most one entry per day in the recent window, regardless of account activity.
    recent_days = F.size(F.collect_set(F.when(is_recent, F.col("day"))))
    is_free = F.max("last_free_ts").eqNullSafe(F.max("last_ts"))
    # Apply the same time decay to the session count and to its exposure (the account's age).
    decayed_sessions = F.sum(1 / (1 + (as_of_ms - F.col("day")) / _LOOKBACK_MS) ** 2)
    age_ms = F.greatest(
        F.coalesce(as_of_ms - F.min("registration"), F.lit(_LOOKBACK_MS)), F.lit(0)
    )
    decayed_days = age_ms / (1 + age_ms / _LOOKBACK_MS) / DAY_MS
    features = F.array(
        F.log1p(recent_views),
        F.log1p(recent_days),
        F.log1p(F.count_if(is_recent)),
        F.log1p(decayed_sessions) - F.log(2 + decayed_days),
        (as_of_ms - F.max("last_ts")) / DAY_MS,
        is_free.cast("double"),
        F.sign(F.sum("cancels")),
        *(F.sum(name) / (total_views + _PRIOR_VIEWS) for name in pages),
    )
    return (
        sessions.withColumn(
            "weeks_back", F.explode(F.lit(list(range(training_weeks + 1))))
        )
        .filter(F.col("day") < as_of_ms)
        .groupBy("userId", "weeks_back")
        .agg(
            recent_views.alias("recent_views"),
            recent_days.alias("recent_days"),
            is_free.alias("free"),
            features.alias("features"),
        )
        .filter(all_not_null("recent_views"))
    )


def _add_label(
    users: DataFrame, events: DataFrame, cutoff: date, label_col: str
) -> DataFrame:
    """Label each row by whether the user has an event in the week after its as-of date."""
    weeks_back = -F.floor((F.col("ts") - epoch_ms(cutoff)) / WEEK_MS)
    labels = events.select(
        "userId", weeks_back.alias("weeks_back"), F.lit(True).alias(label_col)
    )
    labels = labels.filter("weeks_back >= 0").distinct()
    return users.join(labels, ["userId", "weeks_back"], "left").fillna(
        {label_col: False}
    )


def _score_users(users: DataFrame, label_col: str, fallback: Column) -> DataFrame:
    """Score users as of the cutoff, using `fallback` if the training data lacks either class."""
    users = materialize(users)
    train_df = users.filter("weeks_back > 0")
    score = fallback
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if 0 < num_positives < num_examples:
        labeled = train_df.select(
            array_to_vector("features"), F.col(label_col).cast("double")
        )
        ridge = LogisticRegression(regParam=_PRIOR_USERS / num_examples, tol=1e-4)
        model = ridge.fit(labeled.toDF("features", "label"))
        features = (F.col("features")[index] for index in range(model.numFeatures))
        score = 1 / (1 + F.exp(-linear_predictor(model, features)))
    current_users = users.filter("weeks_back = 0")
    return current_users.select(
        "userId", "recent_views", label_col, score.alias("score")
    )
