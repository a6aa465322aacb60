"""A/B test analysis, using each event's `tag` column as the experiment arm."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.time import epoch_day
from tunelake.functions.values import all_not_null, safe_divide
from tunelake.workspace import materialize


def compare_experiment_arms(
    page_views: DataFrame, control_arm: str = "control"
) -> DataFrame:
    """Compute each per-user metric's mean by arm and its Welch `z_score` against the control.

    The unit of analysis is the user, so all accounts have equal weight regardless of activity.
    Users who appear in more than one arm are excluded.
    """
    page = F.col("page")
    metrics = {
        "active_days": F.count_distinct(epoch_day()),
        "log_views": F.log(F.count("*")),
        "upgraded": F.count_if(page == "Submit Upgrade") > 0,
        "cancelled": F.count_if(page == "Cancel Account") > 0,
    }
    user_metrics = (
        page_views.filter(all_not_null("userId", "ts"))
        .groupBy("userId")
        .agg(
            F.when(F.min("tag") == F.max("tag"), F.min("tag")).alias("arm"),
            *(metric.cast("double").alias(name) for name, metric in metrics.items()),
        )
        .filter(all_not_null("arm"))
    )
    arm_stats = materialize(
        user_metrics.unpivot("arm", list(metrics), "metric", "value")
        .groupBy("metric", "arm")
        .agg(
            F.count("*").alias("users"),
            F.avg("value").alias("mean"),
            (F.var_samp("value") / F.count("*")).alias("noise"),
        )
    )
    control_stats = arm_stats.filter(F.col("arm") == control_arm).select(
        "metric",
        F.col("mean").alias("control_mean"),
        F.col("noise").alias("control_noise"),
    )
    std_error = F.sqrt(F.col("noise") + F.col("control_noise"))
    z_score = F.when(
        F.col("arm") != control_arm,
        safe_divide(F.col("mean") - F.col("control_mean"), std_error),
    )
    comparison = arm_stats.join(control_stats, "metric", "left")
    return comparison.select("metric", "arm", "users", "mean", z_score.alias("z_score"))
