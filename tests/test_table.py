"""Test that table writes are idempotent and recover from a failure at any step."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    collect_multiset,
    list_data_files,
    create_df,
    shuffles,
    stopped_at,
    collect_tuples,
)
from tunelake.schemas import schema_of
from tunelake.sources.files import HadoopFileSystem
from tunelake.sources.folded import MergeOnReadTable
from tunelake.sources.table import REWRITTEN_FILE_PREFIX, Table

SCHEMA = schema_of("date_id", "count")
MONDAY, TUESDAY, WEDNESDAY = (date(2023, 10, day) for day in (16, 17, 18))


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, values)


@pytest.fixture
def table(spark, tmp_path, rows) -> Table:
    table = Table(spark, str(tmp_path / "a table"), SCHEMA)
    assert table.append(rows((MONDAY, 1), (TUESDAY, 2), (None, 3))) == {
        MONDAY,
        TUESDAY,
        None,
    }
    return table


def counts(table: Table) -> list[int]:
    return sorted(count for _, count in collect_tuples(table.read()))


def add_up(rows):
    return rows.groupBy("date_id").agg(F.sum("count").alias("count"))


def test_missing_table_reads_as_empty_with_schema(spark, tmp_path):
    df = Table(spark, str(tmp_path / "missing"), SCHEMA).read()
    assert (df.dtypes, df.count()) == ([("date_id", "date"), ("count", "bigint")], 0)


def test_read_prunes_partitions(table):
    pruned_df = table.read([MONDAY, WEDNESDAY, None])
    assert set(collect_tuples(pruned_df)) == {(MONDAY, 1), (None, 3)}
    assert len(pruned_df.inputFiles()) == 2


def test_empty_input_leaves_files_unchanged(table, rows):
    files_before = list_data_files(table.path)
    table.append(rows())
    table.append_once(rows(), "nothing")
    table.replace(rows())
    table.merge(rows(), add_up)
    assert list_data_files(table.path) == files_before


def test_replace_clears_specified_partitions_without_new_rows(table, rows):
    table.replace(rows((WEDNESDAY, 9)), [MONDAY, WEDNESDAY, None])
    assert counts(table) == [2, 9]


def test_replace_handles_date_in_gregorian_cutover_gap(table, rows):
    for count in (7, 8):
        table.replace(rows((date(1582, 10, 10), count)), [date(1582, 10, 10)])
    assert counts(table) == [1, 2, 3, 8]


def test_writes_with_batch_id_are_idempotent(table, rows):
    for _ in range(2):
        table.append_once(rows((WEDNESDAY, 5)), "first")
        table.merge(rows((MONDAY, 10), (None, 10)), add_up, "second")
    assert counts(table) == [2, 5, 11, 13]
    assert not list(Path(table.path, "_journal").iterdir())


def test_merge_rewrites_only_affected_partitions(table, rows):
    files_before = list_data_files(table.path)
    table.merge(rows((MONDAY, 10)), add_up)
    assert {
        file.split("/")[0] for file in files_before - list_data_files(table.path)
    } == {f"date_id={MONDAY}"}


@pytest.mark.parametrize(
    ("purge", "owner", "step"),
    [
        (False, HadoopFileSystem, "write_note"),
        *((False, Table, step) for step in ("_retire", "_move_in", "_close")),
        *((True, Table, step) for step in ("_overwrite", "_close")),
    ],
)
def test_interrupted_merge_is_applied_once_on_retry(table, rows, purge, owner, step):
    with stopped_at(owner, step):
        table.merge(rows((MONDAY, 10)), add_up, "late", purge)
    table.merge(rows((MONDAY, 10)), add_up, "late", purge)
    assert counts(table) == [2, 3, 11]
    assert Path(table.path, "_retired").exists() != purge


def test_recover_restores_partition_lost_during_overwrite(table, rows):
    with stopped_at(Table, "_overwrite"):
        table.merge(rows((MONDAY, 10)), add_up, purge=True)
    for file in Path(table.path, f"date_id={MONDAY}").iterdir():
        file.unlink()
    table.recover()
    assert counts(table) == [2, 3, 11]


def purge_into_several_files(table: Table) -> None:
    """Purge Tuesday's only row and repartition the remaining rows across four tasks."""
    table.rewrite(
        [MONDAY, TUESDAY, None],
        lambda df: df.filter("count IS DISTINCT FROM 2"),
        layout=lambda df: df.repartition(4),
        purge=True,
    )


def test_purge_rereads_only_one_file_per_partition(spark, table, rows):
    table.append(rows(*((day, n) for day in (MONDAY, None) for n in range(10, 510))))
    with shuffles(spark) as metrics:
        purge_into_several_files(table)
    assert table.read().count() == 1002
    assert 1000 < metrics["read"] < 1300


@pytest.mark.parametrize(
    "step", ["_overwrite", "_overwrite_with_nothing", "_move_in", "_close"]
)
def test_purge_recovery_preserves_nulls_and_duplicates_and_deletes_old_files(
    table, rows, step
):
    table.append(rows(*[(MONDAY, 7), (MONDAY, None), (None, 7), (None, None)] * 9))
    expected = collect_multiset(table.read([MONDAY, None]))
    with stopped_at(Table, step):
        purge_into_several_files(table)
    table.recover()
    assert collect_multiset(table.read()) == expected
    assert all(
        f"/{REWRITTEN_FILE_PREFIX}" in file for file in list_data_files(table.path)
    )
    assert not Path(table.path, "_retired").exists()


@pytest.mark.parametrize(
    "step", [(HadoopFileSystem, "write_note"), (Table, "_move_in"), (Table, "_close")]
)
def test_interrupted_append_is_applied_once_on_retry(table, rows, step):
    with stopped_at(*step):
        table.append_once(rows((MONDAY, 7), (WEDNESDAY, 8)), "batch")
    table.append_once(rows((MONDAY, 7), (WEDNESDAY, 8)), "batch")
    assert counts(table) == [1, 2, 3, 7, 8]


def test_rewrite_rejects_output_outside_selected_partitions(table):
    with pytest.raises(ValueError, match="other partitions"):
        table.rewrite([MONDAY], lambda df: df.withColumn("date_id", F.lit(TUESDAY)))
    table.recover()
    assert counts(table) == [1, 2, 3]


def test_failed_validation_preserves_existing_rows(table):
    def failing_check(_):
        raise RuntimeError("wrong count")

    with pytest.raises(RuntimeError):
        table.rewrite([MONDAY], lambda df: df.limit(0), check=failing_check)
    table.recover()
    assert counts(table) == [1, 2, 3]


def test_upserts_preserve_existing_files_until_compaction_threshold(
    spark, tmp_path, rows
):
    table = MergeOnReadTable(spark, str(tmp_path / "folded"), SCHEMA, add_up)
    table.upsert(rows((MONDAY, 1), (TUESDAY, 5)))
    files_before = list_data_files(table.path)
    for batch_id in ("a", "b", "b"):
        table.upsert(rows((MONDAY, 1)), batch_id)
    assert files_before < list_data_files(table.path) and counts(table) == [3, 5]
    assert table.fold() == set()
    assert table.fold(few_files=2) == {MONDAY}
    assert len(list_data_files(table.path)) == 2 and counts(table) == [3, 5]


def test_table_retains_initial_bucket_count(spark, tmp_path):
    for num_buckets in (3, 50):
        table = Table(
            spark, str(tmp_path / "keyed"), schema_of("userId", "bucket"), "bucket"
        )
        buckets = spark.range(99).select(table.bucket_of("id", num_buckets))
        assert table.partitions_of(buckets) == {0, 1, 2}
