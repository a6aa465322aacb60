"""Test query plans for scalability: pruned scans, few shuffles and limits before shuffles."""

import re
from pathlib import Path

import pytest

from tests.support import explain_plan
from tunelake.audience.sessions import compute_skip_rates
from tunelake.discovery.queries import songs_played_together
from tunelake.kinds import LISTEN
from tunelake.operators.layers import to_gold, to_silver, with_state_name
from tunelake.operators.skew import HotKeys, salt
from tunelake.reports.queries import top_songs_by_state_day
from tunelake.sources.snapshot import Snapshot
from tunelake.workspace import materialize, scratch, shared_folder, tidy


@pytest.fixture
def data(spark, data_root) -> Snapshot:
    return Snapshot(spark, data_root / "sf0.1")


def physical_operators(df) -> list[str]:
    """Return the physical plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


def test_gold_broadcasts_small_lookups_and_prunes_columns(data):
    gold_df = to_gold(
        to_silver(data.listens(), LISTEN, data.state_codes()), data.songs()
    )
    assert physical_operators(gold_df).count("BroadcastHashJoin") == 2
    assert "firstName" not in explain_plan(gold_df) and "album" not in explain_plan(
        gold_df
    )


def test_only_state_lookup_is_broadcast_above_session_threshold(cluster, data):
    plan = explain_plan(top_songs_by_state_day(cluster, data.folder))
    (broadcast_input,) = re.findall(r"BroadcastExchange\nInput \[2\]: (.*)", plan)
    assert "stateName" in broadcast_input and plan.count(") BroadcastExchange") == 1


def test_oversized_state_lookup_is_not_broadcast(cluster, data):
    state_codes_df = cluster.range(10**6).selectExpr(
        "string(id) AS stateCode", "'Far' AS stateName"
    )
    enriched_df = with_state_name(
        Snapshot(cluster, data.folder).logins(), state_codes_df
    )
    assert "BroadcastExchange" not in physical_operators(enriched_df)


def test_lookup_estimated_below_broadcast_threshold_is_not_shuffled_at_runtime(
    spark, data
):
    """The threshold is above the catalog's estimated size but below its size after aggregation."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    chart_df = top_songs_by_state_day(session, data.folder)
    chart_df.collect()
    assert "isFinalPlan=true" in explain_plan(
        chart_df
    ) and "SortMergeJoin" not in physical_operators(chart_df)


def test_chart_prunes_columns_and_limits_before_shuffle(spark, data):
    chart_df = top_songs_by_state_day(spark, data.folder)
    assert "struct<ts:bigint,state:string,artist:string,song:string>" in explain_plan(
        chart_df
    )
    assert "WindowGroupLimit Exchange" in " ".join(physical_operators(chart_df))


def test_unskewed_sessions_are_sorted_with_one_shuffle(data):
    operators = physical_operators(compute_skip_rates(data.listens()))
    assert operators[: operators.index("HashAggregate")].count("Exchange") == 1


def test_salting_distributes_identical_hot_key_rows(spark):
    df = spark.range(0, 90_000, 1, 60).selectExpr("if(id % 3 = 0, 0, id) AS key")
    hot_keys = HotKeys(df, ["key"])
    assert df.filter(hot_keys.is_hot()).distinct().count() == 1
    bucket_counts_df = (
        df.withColumn("salt", salt(df, hot_keys.parts())).groupBy("key", "salt").count()
    )
    assert bucket_counts_df.agg({"count": "max"}).first()[0] < 90_000 / 20


def test_intermediate_tables_are_written_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    with scratch(spark) as workspace:
        temp_df = workspace.keep(spark.range(3))
        assert all(
            shared_folder(spark) in file
            for file in temp_df.union(materialized_df).inputFiles()
        )
    assert materialized_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        temp_df.collect()


def test_query_cleans_up_unreferenced_intermediate_tables(
    spark, data_root, tmp_path, monkeypatch
):
    monkeypatch.setattr("tunelake.workspace.shared_folder", lambda _: str(tmp_path))
    result_df = songs_played_together(spark, data_root / "sf0.001")
    input_folders = {Path(file).parent.name for file in result_df.inputFiles()}
    assert {
        folder.name for folder in tmp_path.iterdir()
    } == input_folders and result_df.count() > 0


def test_job_cleanup_preserves_input_tables(spark):
    input_df = materialize(spark.range(3))
    assert (
        tidy(lambda df: materialize(materialize(df)))(input_df).count()
        == input_df.count()
        == 3
    )


def test_number_of_hot_keys_is_not_capped(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    df = session.range(3_000_000).selectExpr("id % 300 AS key")
    keys_df = session.range(300).toDF("key")
    assert keys_df.filter(HotKeys(df, ["key"]).is_hot()).count() == 300
