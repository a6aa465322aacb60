"""Subscription analytics: upgrade funnel, survival analysis and entitlement audit."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.time import SECOND_MS, epoch_day, epoch_ms
from tunelake.functions.values import all_not_null, safe_divide
from tunelake.operators.joins import lookup_join
from tunelake.operators.sequences import as_of_join
from tunelake.plans.erasure import CANCEL_PAGE
from tunelake.plans.subscriptions import build_subscription_periods
from tunelake.workspace import materialize

UPGRADE_FUNNEL_STEPS = (
    "page = 'NextSong' AND level = 'free'",
    "page = 'Upgrade'",
    "page = 'Submit Upgrade'",
    "page = 'NextSong' AND level = 'paid'",
)


def compute_funnel(
    events: DataFrame, steps: Sequence[Column | str] = UPGRADE_FUNNEL_STEPS
) -> DataFrame:
    """Compute user count, conversion rate and mean time to convert for each ordered funnel step."""
    valid_events = events.filter(all_not_null("userId", "ts"))
    converted_users, step_totals = None, []
    for step_number, condition in enumerate(steps, start=1):
        step_events = valid_events.filter(condition).select("userId", "ts")
        if converted_users is None:
            step_events = step_events.withColumn("since", F.lit(None).cast("long"))
        else:
            previous_step = converted_users.select("userId", F.col("ts").alias("since"))
            step_events = lookup_join(step_events, previous_step, ["userId"]).filter(
                "ts > since"
            )
        converted_users = materialize(
            step_events.groupBy("userId", "since").agg(F.min("ts").alias("ts"))
        )
        step_totals.append(
            converted_users.agg(
                F.lit(step_number).alias("step"),
                F.count("*").alias("users"),
                (F.avg(F.col("ts") - F.col("since")) / SECOND_MS).alias("mean_seconds"),
            )
        )
    conversion = safe_divide(
        "users", F.lag("users").over(Window.orderBy("step"))
    ).alias("conversion")
    return reduce(DataFrame.union, step_totals).select(
        "step", "users", conversion, "mean_seconds"
    )


def audit_entitlements(listens: DataFrame, level_changes: DataFrame) -> DataFrame:
    """As-of join listens to the change log and flag subscription level mismatches."""
    listen_cols = ["userId", "ts", "sessionId", "itemInSession", "level"]
    valid_listens = listens.filter(all_not_null("userId", "ts")).select(*listen_cols)
    valid_changes = level_changes.filter(all_not_null("userId", "ts", "level"))
    return as_of_join(valid_listens, valid_changes, ["userId"], ["level"]).select(
        *listen_cols,
        F.col("as_of.level").alias("level_as_of"),
        F.col("as_of.ts").alias("changed_ts"),
        F.coalesce(F.col("level") != F.col("as_of.level"), F.lit(False)).alias(
            "mismatch"
        ),
    )


def estimate_paid_survival(
    level_changes: DataFrame, page_views: DataFrame, cutoff: date
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of paid periods by duration in whole `days`.

    A period ends with a downgrade to free or an account cancellation. Periods still active at the
    cutoff are `censored`: they count as at risk for their observed duration, but never as ended.
    """
    cancellations = page_views.filter(F.col("page") == CANCEL_PAGE).withColumn(
        "level", F.lit("free")
    )
    changes = level_changes.filter(F.col("level").isin("paid", "free")).select(
        "userId", "ts", "level"
    )
    changes = changes.union(cancellations.select(*changes.columns)).filter(
        F.col("ts") < epoch_ms(cutoff)
    )
    duration_ms = F.coalesce("valid_to", F.lit(epoch_ms(cutoff))) - F.col("valid_from")
    duration_counts = (
        build_subscription_periods(changes)
        .filter(F.col("level") == "paid")
        .groupBy(epoch_day(duration_ms).alias("days"))
        .agg(
            F.count("valid_to").alias("ended"),
            F.count_if("is_current").alias("censored"),
        )
    )
    # These unpartitioned windows hold one row per duration in days, regardless of user count.
    at_risk = F.sum(F.col("ended") + F.col("censored")).over(
        Window.orderBy(F.desc("days"))
    )
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        Window.orderBy("days")
    )
    risk_table = duration_counts.select(
        "days", at_risk.alias("at_risk"), "ended", "censored"
    )
    return risk_table.withColumn("survival", survival)
