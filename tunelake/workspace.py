"""Scratch storage shared by all executors, and helpers for multi-step jobs."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tunelake.sources.files import HadoopFileSystem, OwnFolder
from tunelake.sources.sizes import source_folders

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_job_tables: ContextVar[list[OwnFolder]] = ContextVar("tables_of_job")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. If unset, only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tunelake-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the checkpoint directory as Parquet and read them back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size stats.
    """
    spark = rows.sparkSession
    table_dir = HadoopFileSystem(spark).own_folder(shared_folder(spark))
    _job_tables.get([]).append(table_dir)
    return _materialize_to_parquet(rows, table_dir.path)


def tidy(job: Callable[..., DataFrame | None]) -> Callable:
    """Decorate a job to delete the tables it materializes, except those its result depends on."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame | None:
        token = _job_tables.set(table_dirs := [])
        try:
            result = job(*args, **kwargs)
        finally:
            _job_tables.reset(token)
        referenced_dirs = (
            source_folders(result) if table_dirs and result is not None else ()
        )
        for table_dir in table_dirs:
            if table_dir.path.rpartition("/")[2] in referenced_dirs:
                _job_tables.get([]).append(table_dir)
            else:
                table_dir.remove()
        return result

    return wrapper


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    with _eager_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a write completes, rather than at garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


class Scratch:
    """Temporary storage for a job's intermediate tables, deleted when its `scratch` block exits."""

    def __init__(self, folder: str):
        self.folder = folder

    def keep(self, rows: DataFrame) -> DataFrame:
        return _materialize_to_parquet(rows, f"{self.folder}/rows-{uuid4().hex}")

    def measure(self, rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Materialize `rows` like `keep`, also returning metrics observed during the write."""
        observation = Observation()
        materialized_df = self.keep(
            rows.observe(observation, *(m.alias(name) for name, m in metrics.items()))
        )
        return materialized_df, observation.get


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Scratch]:
    """Yield storage for intermediate tables. Results must be saved elsewhere before exiting."""
    with HadoopFileSystem(spark).temporary_folder(shared_folder(spark)) as temp_dir:
        yield Scratch(temp_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions within the block, then unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, job: Callable, arguments: Sequence) -> list:
    """Run independent Spark jobs concurrently so that a small job doesn't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(arguments), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), arg) for arg in arguments
        ]
        return [future.result() for future in futures]
