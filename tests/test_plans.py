"""Test batch jobs with reruns, late events and failures. Events and corrupt lines are synthetic."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_table,
    at,
    collect_multiset,
    list_data_files,
    create_df,
    write_bronze_file,
    run_sql,
    shuffles,
    stopped_at,
    collect_tuples,
)
from tunelake.cli import main
from tunelake.kinds import PAGE_VIEW
from tunelake.plans.adoption import import_bronze
from tunelake.plans.compaction import compact
from tunelake.plans.erasure import erase_cancelled
from tunelake.plans.profiles import UserProfiles
from tunelake.plans.queries import compact_silver_files, load_listen_star_schema
from tunelake.plans.specs import RollupSpec
from tunelake.plans.star import ListenStar
from tunelake.plans.subscriptions import SubscriptionHistory
from tunelake.schemas import SONG_FIELDS, schema_of
from tunelake.sources.table import Table

MONDAY, TUESDAY, WEDNESDAY = (date(2023, 10, day) for day in (16, 17, 18))


def listen(day: date, song: str = "One", **fields) -> dict:
    return {
        "ts": at(f"{day}T12:00"),
        "artist": "A",
        "song": song,
        "state": "DC",
        **fields,
    }


def create_delivery_df(spark, *lines: str):
    rows = [("songs.csv", line, sequence) for sequence, line in enumerate(lines)]
    return create_df(spark, "file_name string, line string, sequence long", rows)


def daily_counts(lake, kind: str) -> dict[date, int]:
    return dict(
        collect_tuples(lake.rollup(kind).read().groupBy("date_id").sum("count"))
    )


def test_profile_upsert_is_idempotent_and_order_independent(spark, lake):
    newer_df = create_df(
        spark, "page_view_events", [{"userId": 1, "ts": 20, "level": "paid"}]
    )
    older_df = create_df(
        spark,
        "page_view_events",
        [{"userId": 1, "ts": 10, "level": "free", "city": ""}],
    )
    profiles = UserProfiles(lake)
    for batch_df in (newer_df, older_df, older_df):
        profiles.upsert(batch_df)
    assert collect_tuples(profiles.read()) == [
        (1, 10, 20, "paid", "", None, None, None)
    ]


def test_late_change_splits_existing_subscription_period(spark, lake):
    schema = "userId long, ts long, level string"
    history = SubscriptionHistory(lake)
    history.merge(
        create_df(spark, schema, [(1, 10, "paid"), (1, 30, "paid"), (2, 5, "free")]),
        "first",
    )
    for _ in range(2):
        history.merge(create_df(spark, schema, [(1, 20, "free")]), "late")
    assert sorted(collect_tuples(history.read())) == [
        (1, 10, 20, "paid", False),
        (1, 20, 30, "free", False),
        (1, 30, None, "paid", True),
        (2, 5, None, "free", True),
    ]


def test_compaction_targets_file_size_and_preserves_rows(spark, lake):
    table = lake.table("scattered", schema_of("ts", "date_id"))
    df = spark.range(0, 60_000, 1, 12).selectExpr(
        "xxhash64(id) AS ts", "if(id % 100 = 0, NULL, DATE'2023-10-16') AS date_id"
    )
    df.write.partitionBy("date_id").parquet(table.path)
    table.append(create_df(spark, table.schema, [(1, TUESDAY)]))
    rows_before = collect_multiset(table.read())
    tuesday_files = table.read([TUESDAY]).inputFiles()

    assert compact(table, target_bytes=200_000) == {MONDAY, None}
    assert collect_multiset(table.read()) == rows_before
    assert [len(table.read([day]).inputFiles()) for day in (MONDAY, None)] == [3, 1]
    assert table.read([TUESDAY]).inputFiles() == tuesday_files
    assert compact(table, target_bytes=200_000) == set()


def test_compacted_silver_aggregates_match_source(spark, data_root):
    expected_sql = """
        SELECT epoch_ms(ts)::DATE AS date_id, count(*) AS row_count,
               count(*) FILTER (state IN (SELECT trim(stateCode) FROM state_codes)) AS named_rows,
               min(ts) AS min_ts, max(ts) AS max_ts, sum(duration) AS total_duration,
               count(DISTINCT epoch_ms(received_ts)::DATE) AS files_before, 1::BIGINT AS files_after
        FROM listen_events GROUP BY date_id"""
    data_dir = data_root / "sf0.001"
    assert_same_table(
        compact_silver_files(spark, data_dir).toArrow(), run_sql(data_dir, expected_sql)
    )


def test_erasure_rerun_completes_and_deletes_late_arriving_lines(lake):
    retained_lines = [
        '{"userId": 2,  "sessionId": 10}',
        '{"sessionId": 11}',
        "not json",
        '{"userId": 1',
    ]
    write_bronze_file(
        lake,
        "page_view",
        MONDAY,
        {"userId": 1, "sessionId": 10, "page": "Cancel Account"},
    )
    write_bronze_file(
        lake,
        "listen",
        MONDAY,
        {"userId": 1},
        {"sessionId": 10},
        '{"userId": 1, "fir',
        *retained_lines,
    )
    write_bronze_file(lake, "listen", TUESDAY, {"userId": 2})
    with stopped_at(Table, "_close"):
        erase_cancelled(lake)

    write_bronze_file(
        lake, "auth", WEDNESDAY, {"userId": 1}, {"userId": "", "sessionId": 10}
    )
    assert ("auth", WEDNESDAY, 2, 2, 0) in collect_tuples(erase_cancelled(lake))
    assert sorted(
        line for (line,) in collect_tuples(lake.bronze_lines().select("line"))
    ) == sorted([*retained_lines, '{"userId": 2}'])
    assert f"arrival_day={TUESDAY}/part-0" in list_data_files(
        lake.bronze("listen").path
    )
    assert not list_data_files(lake.bronze("page_view").path)


def test_erasure_counts_retained_typed_events_from_parquet_footers(spark, lake):
    schema = schema_of("userId", "sessionId", "page", "arrival_day")
    erased_rows = [(1, 10, "Cancel Account", MONDAY), (None, 10, None, TUESDAY)]
    retained_rows = [
        (2, 10, "Home", TUESDAY),
        (None, None, None, TUESDAY),
        (2, None, None, WEDNESDAY),
    ] * 50
    views_table = lake.table("views", schema, "arrival_day")
    for rows in (erased_rows + retained_rows, retained_rows):
        views_table.append(create_df(spark, schema, rows))
    report_df = erase_cancelled(lake, {PAGE_VIEW: views_table})
    with shuffles(spark) as metrics:
        assert sorted(collect_tuples(report_df)) == [
            ("page_view", MONDAY, 1, 1, 0),
            ("page_view", TUESDAY, 201, 1, 200),
            ("page_view", WEDNESDAY, 100, 0, 100),
        ]
    assert 0 < metrics["read"] < 20
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")


def test_cli_runs_end_to_end_from_ingestion_to_dashboard_query(spark, lake, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "songs.csv").write_text(",".join(SONG_FIELDS) + "\nS1,A,One,,,,,,,,120\n")
    write_bronze_file(
        lake, "listen", MONDAY, listen(MONDAY, duration=60), listen(MONDAY, duration=60)
    )

    root_args = ["--root", lake.root]
    catalog_args = ["--catalog", str(tmp_path / "catalog")]
    days_args = ["--days", "2023-10-15..2023-10-17"]
    main(["load-catalog", *root_args, "--inbox", str(inbox), *catalog_args])
    main(["silver", "listen", *root_args, *days_args])
    main(["gold", *root_args, *days_args, *catalog_args])
    main(["rollup", "listen", *root_args, *days_args])
    query_args = (
        "--by stateName --grain all --where title=One tempo=120 --sums duration".split()
    )
    main(
        [
            "ask",
            "listen",
            *root_args,
            *days_args,
            *query_args,
            "--output",
            str(tmp_path / "answer"),
        ]
    )
    result_df = spark.read.parquet(str(tmp_path / "answer"))
    assert collect_tuples(result_df) == [(None, "Washington DC", 2, 120.0)]


@pytest.mark.parametrize(
    "command",
    [
        "silver heartbeat --root lake --days 2023-10-16",
        "silver listen --root lake",
        "silver listen --root lake --days 2023-10-17..2023-10-16",
        "gold --root lake --days 2023-10-16",
    ],
)
def test_cli_rejects_invalid_or_missing_arguments(command):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code == 2


def test_bronze_import_is_idempotent_and_preserves_source_files(lake, tmp_path):
    valid_paths = [
        "auth/2023-10-16/auth_event.json",
        "auth/2023-10-16/b.json",
        "auth/2023-10-17/a.json",
    ]
    ignored_paths = [
        "auth/2023-10-16/buffer.tmp",
        "auth/latest/a.json",
        "heartbeat/2023-10-16/a.json",
    ]
    for path in valid_paths + ignored_paths:
        (tmp_path / "old" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "old" / path).write_text('{"ts": 0, "state": "DC"}\n\n')
    paths_before = set((tmp_path / "old").rglob("*"))
    assert import_bronze(lake, str(tmp_path / "old"), [TUESDAY])["auth"] == [TUESDAY]
    main(["adopt", "--root", lake.root, "--bronze", str(tmp_path / "old")])
    assert collect_multiset(lake.silver("auth").read().select("arrival_day")) == {
        (MONDAY,): 2,
        (TUESDAY,): 1,
    }
    assert set((tmp_path / "old").rglob("*")) == paths_before


@pytest.mark.parametrize(
    "design",
    [
        ("a", "gold/auth", {}),
        ("a", "silver/auth", {"userId": "long"}),
        ("a", "silver/auth", {"level": "text"}),
        ("../silver", "silver/auth", {}),
        ("auth_hourly", "silver/auth", {}),
    ],
)
def test_invalid_rollup_spec_is_rejected(design):
    with pytest.raises(ValueError):
        RollupSpec(*design)


def test_star_load_is_idempotent_and_preserves_surrogate_keys(spark, lake, catalog):
    star = ListenStar(lake)
    star.load(
        create_df(spark, "listen_events", [listen(MONDAY), {"ts": 1}, {}]),
        catalog.read(),
        "first",
    )
    initial_rows = collect_multiset(star.read())
    second_batch_df = create_df(
        spark, "listen_events", [listen(TUESDAY, "Earlier name"), {"ts": 2}]
    )
    with stopped_at(Table, "append_once"):
        star.load(second_batch_df, catalog.read(), "second")
    for _ in range(2):
        star.load(second_batch_df, catalog.read(), "second")
    final_rows = collect_multiset(star.read())
    assert initial_rows <= final_rows and final_rows.total() == 4
    assert [dimension.table.read().count() for dimension in star.dimensions] == [
        3,
        2,
        1,
    ]


def test_star_schema_round_trips_all_timestamped_listens(cluster, snapshots):
    expected_sql = """
        SELECT ts, epoch_ms(ts)::DATE AS date_id, level, duration, artist, song,
               (SELECT min(song_id) FROM songs WHERE artist_name = artist AND title = song)
                   AS song_id,
               city, state,
               (SELECT min(stateName) FROM state_codes WHERE trim(stateCode, ' ') = state)
                   AS stateName,
               userAgent
        FROM listen_events WHERE ts IS NOT NULL"""
    joined = load_listen_star_schema(cluster, snapshots["odd"]).toArrow()
    dimension_keys = {
        "song_ref": ["artist", "song"],
        "place_ref": ["city", "state"],
        "device_ref": ["userAgent"],
    }
    assert_same_table(
        joined.drop_columns(list(dimension_keys)),
        run_sql(snapshots["odd"], expected_sql),
    )
    for surrogate_key, natural_key in dimension_keys.items():
        distinct_counts = [
            len(collect_multiset(joined.select(cols)))
            for cols in ([surrogate_key], natural_key, [surrogate_key, *natural_key])
        ]
        assert min(distinct_counts) == max(distinct_counts)
