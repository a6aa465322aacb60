"""Size estimates from plan statistics, without reading data. Unknown sizes count as very large."""

from pyspark.sql import DataFrame, SparkSession

# Approximate ratio of shuffle size to source file size.
_EXPANSION_FACTOR = 8


def _estimate_plan_bytes(plan) -> int:
    return int(plan.stats().sizeInBytes())


def _get_plan_leaves(rows: DataFrame) -> list:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for `rows` is within the broadcast threshold."""
    return _estimate_plan_bytes(
        rows._jdf.queryExecution().optimizedPlan()
    ) <= broadcast_limit(rows.sparkSession)


def source_bytes(rows: DataFrame) -> int:
    """Return the estimated total size, in bytes, of all input sources of `rows`."""
    return sum(map(_estimate_plan_bytes, _get_plan_leaves(rows)))


def source_folders(rows: DataFrame) -> set[str]:
    """Return the base name of each input folder or file of `rows`."""
    names = set()
    for leaf in _get_plan_leaves(rows):
        relation = leaf.relation() if leaf.nodeName() == "LogicalRelation" else None
        if relation and relation.getClass().getSimpleName() == "HadoopFsRelation":
            paths = relation.location().rootPaths().mkString("\n")
            names.update(path.rpartition("/")[2] for path in paths.split("\n"))
    return names


def broadcast_limit(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def target_task_bytes(spark: SparkSession) -> int:
    """Return the AQE advisory shuffle partition size in bytes."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(advisory_size)


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the number of tasks needed to shuffle all input sources of `rows`."""
    return -(
        -source_bytes(rows) * _EXPANSION_FACTOR // target_task_bytes(rows.sparkSession)
    )
