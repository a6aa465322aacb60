"""Gold layer tests with a catalog too large to broadcast, using synthetic listens and songs."""

from contextlib import ExitStack
from hashlib import md5

import pytest

from tests.support import create_df
from tunelake.sources.catalog import FolderCatalog
from tunelake.sources.lake import Lake
from tunelake.sources.writers import unsorted_writes

NUM_LISTENS = 40_000


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Create ten days of listens, with 20% skewed to one song and a few unmatched or null songs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    lake = Lake(session, str(tmp_path))
    listens = session.range(NUM_LISTENS).selectExpr(
        "'A' AS artist",
        "if(id % 997 = 1, null, md5(string(if(id % 5 = 0, 0, id % 419)))) AS song",
        "1697414400000 + id * 21600 AS ts",
        "id DIV 7 AS registration",
        "date_add(DATE '2023-10-16', int(id DIV 4000)) AS date_id",
    )
    silver = lake.silver("listen")
    silver.append(silver.read().unionByName(listens, allowMissingColumns=True))
    return lake


@pytest.fixture
def days(lake) -> set:
    return lake.gold().partitions_of(lake.silver("listen").read()) | {None}


@pytest.fixture
def catalog(lake) -> FolderCatalog:
    """Create a catalog of 380 songs in which the most played song and one other are duplicated."""
    songs = lake.spark.range(382).selectExpr(
        "concat('S', id) AS song_id",
        "'A' AS artist_name",
        "md5(string(id % 380)) AS title",
    )
    catalog = FolderCatalog(lake.spark, f"{lake.root}/catalog", buckets=2)
    catalog.append(
        create_df(lake.spark, "songs", []).unionByName(songs, allowMissingColumns=True)
    )
    return catalog


def test_overlapping_writes_restore_config_only_after_last_exit(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    first_write = ExitStack()
    first_write.enter_context(unsorted_writes(spark))
    with unsorted_writes(spark):
        first_write.close()
        assert spark.conf.get(config_key) != "0"
    assert spark.conf.get(config_key) == "0"


def revisions(spark):
    """Build updates that set hotness on 30 songs and give the last ten titles new to the catalog."""
    titles = (
        md5(str(n).encode()).hexdigest() for n in (*range(1, 21), *range(380, 390))
    )
    rows = [
        ("songs.csv", f"S{n},A,{title},,,,,,,0.5,", n)
        for n, title in enumerate(titles, 1)
    ]
    return create_df(spark, "file_name string, line string, sequence long", rows)
