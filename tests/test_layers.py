"""Tests for transformations between lake layers and for rollup queries."""

from datetime import date

import pytest

from tests.support import at, collect_multiset, create_df, collect_tuples
from tunelake.functions.time import event_day
from tunelake.kinds import KINDS
from tunelake.operators.layers import drop_identifiers, join_songs, with_state_name

IDENTIFIER_COLUMNS = {
    "itemInSession",
    "sessionId",
    "zip",
    "firstName",
    "lastName",
    "lon",
    "lat",
    "userId",
}


def test_state_name_lookup_preserves_unmatched_events(spark, lake):
    events = create_df(
        spark, "state string", [("CA",), ("DC",), ("ca",), ("ZZ",), (None,)]
    )
    state_names = dict(collect_tuples(with_state_name(events, lake.state_codes())))
    assert state_names == {
        "CA": "California",
        "DC": "Washington DC",
        "ca": None,
        "ZZ": None,
        None: None,
    }


@pytest.mark.parametrize("kind", KINDS, ids=lambda kind: kind.name)
def test_identifiers_are_dropped(spark, kind):
    output_columns = set(
        drop_identifiers(create_df(spark, kind.schema, [{}]), kind).columns
    )
    assert output_columns == set(kind.silver_fields)
    assert not output_columns & IDENTIFIER_COLUMNS


def test_join_songs_returns_one_row_per_exact_catalog_match(spark):
    listens = create_df(
        spark,
        "artist string, song string, ts long",
        [("A", "One", 1), ("a", "One", 2), (None, "One", 3), ("A", "Two", 4)],
    )
    songs = create_df(
        spark,
        "artist_name string, title string, genre string",
        [("A", "One", "pop"), ("A", "One", "pop"), (None, "One", "folk")],
    )
    joined = join_songs(listens, songs)
    assert joined.columns == ["ts", "artist_name", "title", "genre"]
    assert collect_multiset(joined) == {(1, "A", "One", "pop"): 2}


def test_event_day_uses_requested_timezone(spark):
    events = create_df(spark, "ts long", [(at("2024-01-01T02:00"),), (-1,), (None,)])
    days = events.select(event_day(), event_day(zone="America/New_York").alias("local"))
    assert collect_tuples(days) == [
        (date(2024, 1, 1), date(2023, 12, 31)),
        (date(1969, 12, 31), date(1969, 12, 31)),
        (None, None),
    ]
