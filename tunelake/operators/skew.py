"""Utilities for detecting and salting skewed keys."""

import re
from collections.abc import Sequence
from math import ceil
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.sources.sizes import shuffle_partitions

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_MIN_TASKS = 64
_SALT_BUCKETS = 512

# Cache hot keys per live DataFrame so that iterative jobs sample their input only once.
_hot_key_cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


class HotKeys:
    """Keys whose row count exceeds the average rows per task, estimated from a sample.

    Operators use a more expensive plan to split hot keys and the standard plan for the rest. Both
    plans are exact, so sampling affects only the distribution of work, never the result.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        # Cast so that keys hash consistently across tables, even if types differ (int vs. bigint).
        schema = rows.schema.toNullable()
        self._hash = F.xxhash64(
            *(F.col(name).try_cast(schema[name].dataType) for name in key)
        )
        cache = _hot_key_cache.setdefault(rows, {})
        if tuple(key) not in cache:
            cache[tuple(key)] = self._measure(rows.select(self._hash.alias("key")))
        self._parts = cache[tuple(key)]

    @staticmethod
    def _measure(keys: DataFrame) -> dict[int, int]:
        counts = keys.sample(_SAMPLE_FRACTION, seed=0).rollup("key").count()
        # There are fewer hot keys than tasks, so the limit keeps all of them plus the grand total.
        num_tasks = max(shuffle_partitions(keys.sparkSession), _MIN_TASKS)
        top_counts = dict(
            counts.orderBy(F.desc("count"), "key").limit(num_tasks).collect()
        )
        rows_per_task = top_counts.pop(None, 0) / num_tasks
        return {
            key: ceil(2 * count / rows_per_task)
            for key, count in top_counts.items()
            if count > max(rows_per_task, _MIN_SAMPLED_ROWS)
        }

    def __bool__(self) -> bool:
        return bool(self._parts)

    def is_hot(self) -> Column:
        """Return a non-null boolean column that is true for rows with a hot key."""
        return self._hash.isin(list(self._parts))

    def parts(self) -> Column:
        """Return the number of salt buckets per key, each sized to half an average task's rows."""
        bucket_map = F.map_from_arrays(
            F.lit(list(self._parts)), F.lit(list(self._parts.values()))
        )
        return F.when(self.is_hot(), bucket_map[self._hash]).otherwise(1)


def salt(rows: DataFrame, num_buckets: Column) -> Column:
    """Return an evenly distributed salt in the range [0, `num_buckets`).

    Unlike a random salt, it is deterministic across task retries. Hashing the partition id spreads
    out duplicate rows.
    """
    hashable = (
        name
        for name, dtype in rows.dtypes
        if not re.search(r"\b(map<|variant\b)", dtype)
    )
    quoted = (f"`{name.replace('`', '``')}`" for name in hashable)
    return F.pmod(F.hash(F.spark_partition_id(), *quoted), num_buckets)


def repartition_for_fanout(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to full parallelism before a fan-out, as Spark would coalesce by input size."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def lane() -> Column:
    """Return a salt column, `lane`, for two-stage sketch aggregation.

    Each input task builds a partial sketch per group. Pre-aggregating by `lane` avoids shuffling
    all of them to a single task.
    """
    return (F.spark_partition_id() % _SALT_BUCKETS).alias("lane")
