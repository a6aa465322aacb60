"""Skew-resistant equi-joins that avoid sending all rows of a hot key to one task."""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.values import all_not_null
from tunelake.operators.skew import HotKeys, salt
from tunelake.sources.sizes import (
    broadcast_limit,
    fits_broadcast,
    source_bytes,
    estimate_task_count,
)
from tunelake.workspace import materialize

_BITS_PER_KEY = 24
_BLOOM_MAX_BITS_CONF = "spark.sql.optimizer.runtime.bloomFilter.maxNumBits"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a `lookup` of any size.

    A lookup below the session's broadcast threshold is broadcast. Otherwise hot keys are salted,
    and their lookup rows are replicated for every salt value.
    If `rows` is expensive to compute, pass its source as `keys_from` to detect hot keys there.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup join is inner, left, semi or anti, not {how!r}")
    if fits_broadcast(lookup):
        # Without the hint, adaptive execution could still turn this into an unsalted shuffle.
        return rows.join(F.broadcast(lookup), list(on), how)
    is_small = source_bytes(rows) <= broadcast_limit(rows.sparkSession)
    if is_small or not (hot_keys := HotKeys(keys_from or rows, on)):
        return rows.join(lookup, list(on), how)

    salt_col = f"_salt_{uuid4().hex}"
    salted = rows.withColumn(salt_col, salt(rows, hot_keys.parts()))
    replicated = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), hot_keys.parts() - 1))
    )
    return salted.join(replicated, [*on, salt_col], how).drop(salt_col)


def partitioned_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    partition: Column,
    num_partitions: int,
) -> DataFrame:
    """Run an inner lookup join on file-backed rows, leaving each task with one output `partition`.

    Output partitions are numbered from 0, and each gets its own tasks and a copy of the lookup.
    This avoids another shuffle after the join when the result is written with that partitioning.
    """
    tasks_per_partition = ceil(
        max(
            estimate_task_count(rows), rows.sparkSession.sparkContext.defaultParallelism
        )
        / num_partitions
    )
    hot_keys = HotKeys(rows, on)
    task_col = f"_task_{uuid4().hex}"
    num_salts = (
        F.least(hot_keys.parts(), F.lit(tasks_per_partition)) if hot_keys else F.lit(1)
    )
    key_offset = F.pmod(_hash_join_key(rows, on), F.lit(tasks_per_partition))

    def assign_tasks(df: DataFrame, partition: Column, salt_value: Column) -> DataFrame:
        task_id = (
            partition * tasks_per_partition
            + (key_offset + salt_value) % tasks_per_partition
        ).cast("int")
        return df.withColumn(task_col, task_id).repartitionById(
            num_partitions * tasks_per_partition, task_col
        )

    replicated = lookup.withColumn(
        task_col, F.explode(F.sequence(F.lit(0), num_partitions * num_salts - 1))
    )
    replicated = assign_tasks(
        replicated,
        F.col(task_col) % num_partitions,
        F.floor(F.col(task_col) / num_partitions),
    )
    return (
        assign_tasks(rows, partition, salt(rows, num_salts))
        .join(replicated.hint("merge"), [task_col, *on])
        .drop(task_col)
    )


class Sieve(NamedTuple):
    """A Bloom filter of `words` 64-bit words, with one row in `bits` per nonzero word."""

    bits: DataFrame
    words: int

    @classmethod
    def of(
        cls, keys: DataFrame, on: Sequence[str], types_from: DataFrame | None = None
    ) -> "Sieve":
        """Build a filter from `keys`, cast to the key types of `types_from` if it is given."""
        num_bits = min(
            keys.count() * _BITS_PER_KEY,
            int(keys.sparkSession.conf.get(_BLOOM_MAX_BITS_CONF)),
        )
        num_words = max(num_bits // 64, 1)
        index, mask = _get_bloom_word_and_mask(
            _hash_join_key(types_from or keys, on), num_words
        )
        return cls(
            keys.groupBy(index.alias("word")).agg(F.bit_or(mask).alias("bits")),
            num_words,
        )

    def stored(self) -> "Sieve":
        """Return a materialized copy of the filter for reuse across tables."""
        return self._replace(bits=materialize(self.bits))


def split_by_bloom_filter(
    rows: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    bloom_filter: Sieve | None = None,
    false_positives: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for `keys` and definite non-matches, without a shuffle.

    The keys are broadcast as a Bloom filter, capped at the session's runtime Bloom filter size.
    Too many keys only raise the false positive rate. Pass `bloom_filter` to reuse an existing one.

    `false_positives` holds the distinct keys of `rows` that pass the filter but are not in `keys`.
    Providing it makes the split exact. It must be small enough to broadcast.
    """
    bloom_filter = bloom_filter or Sieve.of(keys, on, rows)
    suffix = uuid4().hex
    word_col = f"_word_{suffix}"
    bits_col = f"_bits_{suffix}"
    flag_col = f"_false_hit_{suffix}"
    index, mask = _get_bloom_word_and_mask(_hash_join_key(rows, on), bloom_filter.words)
    filter_words = F.broadcast(bloom_filter.bits.toDF(word_col, bits_col))
    joined = rows.withColumn(word_col, index).join(filter_words, word_col, "left")
    may_match = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    if false_positives is not None:
        excluded_keys = F.broadcast(false_positives.withColumn(flag_col, F.lit(True)))
        joined = joined.join(excluded_keys, list(on), "left")
        may_match = may_match & all_not_null(*on) & F.isnull(flag_col)
    temp_cols = word_col, bits_col, flag_col
    return joined.filter(may_match).drop(*temp_cols), joined.filter(~may_match).drop(
        *temp_cols
    )


def bloom_semi_join(
    rows: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    bloom_filter: Sieve | None = None,
) -> DataFrame:
    """Semi join to `keys` that match a minority of `rows`, filtering rows before any shuffle."""
    candidates = (
        rows
        if fits_broadcast(keys)
        else split_by_bloom_filter(rows, keys, on, bloom_filter)[0]
    )
    return lookup_join(candidates, keys, on, "semi")


def _get_bloom_word_and_mask(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of its three bits in that word."""
    bits = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("long"), n) for n in bits
    )
    return F.shiftrightunsigned(key_hash, 18) % num_words, first.bitwiseOR(
        second
    ).bitwiseOR(third)


def _hash_join_key(rows: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key, cast to its types in `rows` so that both sides hash identically."""
    schema = rows.schema.toNullable()
    return F.xxhash64(*(F.col(name).try_cast(schema[name].dataType) for name in on))
