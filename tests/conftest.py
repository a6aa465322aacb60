import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_snapshot import generate_edge_case_tables
from tests.support import create_df, write_snapshot
from tunelake.sources.catalog import FolderCatalog
from tunelake.sources.lake import Lake


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession with a large UTC offset to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tunelake-tests")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 snapshots."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshots(data_root, tmp_path_factory) -> dict[str, str]:
    return {
        "ordinary": str(data_root / "sf0.01"),
        "odd": write_snapshot(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Create an empty lake whose state lookup has a BOM and a code with trailing whitespace."""
    root = tmp_path / "lake"
    root.mkdir()
    (root / "state_codes.csv").write_text(
        "stateCode,stateName\nCA,California\nNY,New York\nDC ,Washington DC\n",
        "utf-8-sig",
    )
    return Lake(spark, str(root), str(root / "state_codes.csv"))


@pytest.fixture
def catalog(spark, lake) -> FolderCatalog:
    catalog = FolderCatalog(spark, f"{lake.root}/catalog")
    catalog.append(
        create_df(
            spark, "songs", [{"song_id": "S1", "artist_name": "A", "title": "One"}]
        )
    )
    return catalog


@pytest.fixture(scope="session")
def cluster(spark):
    """Create a SparkSession with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
