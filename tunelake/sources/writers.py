"""Partitioned writes that use concurrent output file writers instead of sorting rows."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# A task that writes to more partitions than this falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 16

_active_writes: Counter = Counter()
_lock = Lock()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers, unless the session already sets its own limit.

    This avoids the sort by partition, which spills in large tasks. Spark reads the setting at both
    planning and execution time and the values must match, so it is reset only after the last of
    the session's concurrent writes finishes.
    """
    session = spark._jsparkSession
    with _lock:
        if (
            manages_conf := session in _active_writes
            or spark.conf.get(_OPEN_FILES_CONF) == "0"
        ):
            spark.conf.set(_OPEN_FILES_CONF, _MAX_OPEN_FILES)
            _active_writes[session] += 1
    try:
        yield
    finally:
        if manages_conf:
            with _lock:
                _active_writes[session] -= 1
                if not _active_writes[session]:
                    del _active_writes[session]
                    spark.conf.set(_OPEN_FILES_CONF, 0)
