"""Test helpers for building small inputs and comparing results."""

import json
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunelake.sources.snapshot import TABLES


def at(timestamp: str) -> int:
    """Convert an ISO timestamp, interpreted as UTC, to epoch milliseconds."""
    return round(
        datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc).timestamp()
        * 1000
    )


def _to_arrow_table(schema: StructType, rows) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, schema: str | StructType, rows) -> DataFrame:
    """Create a DataFrame from tuples or partial dicts; `schema` may also name a snapshot table."""
    if isinstance(schema, str):
        schema = TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_snapshot(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet snapshot, leaving any omitted tables empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def collect_multiset(result: DataFrame | pa.Table) -> Counter:
    return Counter(collect_tuples(result))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        *(sorted(collect_tuples(t), key=_row_sort_key) for t in (actual, expected))
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _schema_signature(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _row_sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return repr([0.0 if isinstance(value, float) else value for value in row]), floats


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def shuffles(spark):
    """Yield a counter of records shuffled (`rows`) and read from files (`read`), filled on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    totals = Counter()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "shuffles",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield totals
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for file in Path(log_dir).rglob("events_*"):
            for event in map(json.loads, file.read_bytes().splitlines()):
                if metrics := event.get("Task Metrics"):
                    totals["rows"] += metrics["Shuffle Write Metrics"][
                        "Shuffle Records Written"
                    ]
                    totals["read"] += metrics["Input Metrics"]["Records Read"]


def list_data_files(path: str) -> set[str]:
    """Return a table's data file paths, relative to the table directory."""
    return {str(file.relative_to(path)) for file in Path(path).glob("*=*/part-*")}


def write_bronze_file(
    lake, kind: str, day: str, *events: dict | str, name: str = "part-0"
) -> None:
    """Write events or raw lines to a file in a bronze `arrival_day` partition."""
    partition_dir = Path(lake.bronze(kind).path) / f"arrival_day={day}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    lines = (event if isinstance(event, str) else json.dumps(event) for event in events)
    (partition_dir / name).write_text("".join(f"{line}\n" for line in lines), "utf-8")


def simulate_uncommitted_write(table, rows: DataFrame) -> None:
    """Create the uncommitted files Spark leaves when a job crashes after one completed task."""
    task_dir = f"{table.path}/_temporary/0/task_202310160000001_0001_m_000000"
    rows.select(*table.schema.names).write.partitionBy(table.partition).parquet(
        task_dir
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopped_at(owner, name: str):
    """Patch `owner.name` to raise `SimulatedCrash` and assert that the block fails with it."""

    def raise_crash(*_, **__):
        raise SimulatedCrash("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, raise_crash)
        with pytest.raises(Exception, match="stopped for the test"):
            yield
