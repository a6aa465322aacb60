"""Test data quality edge cases not covered by the snapshots. All lines and names are synthetic."""

import unicodedata

from tests.support import collect_multiset, create_df, collect_tuples
from tunelake.quality.lines import (
    get_quarantine_table,
    profile_json_fields,
    validate_and_route_lines,
)
from tunelake.quality.matching import diagnose_unmatched_songs


def log(spark, *lines: str, kind: str = "auth"):
    return create_df(
        spark, "log_lines", [(n, kind, "web", 0, line) for n, line in enumerate(lines)]
    )


def test_lines_are_routed_to_bronze_or_quarantine_exactly_once(spark, lake):
    reason_by_line = {
        '{"ts": 600000, "userId": ""}': None,
        '{"ts": 600001}': "clock_ahead",
        '{"ts": 600001, "lon": "7"}': "wrong_type",
        '{"ts": "1", "lon": "7"}': "bad_ts",
        '{"ts": 1}}': "malformed",
        "\t": "blank",
    }
    for _ in range(2):
        validate_and_route_lines(lake, log(spark, *reason_by_line), "monday")
    valid_rows = [(line, None) for _, _, line in collect_tuples(lake.bronze_lines())]
    quarantined_rows = collect_tuples(
        get_quarantine_table(lake).read().select("line", "reason")
    )
    assert sorted(valid_rows + quarantined_rows) == sorted(reason_by_line.items())


def test_field_type_inference_ignores_json_syntax_inside_strings(spark):
    lines_df = log(
        spark,
        r'{"v2": "x\": 1", "n": -1.5e3, "v2" : "7", "é": "", "list": ["a", {"b": 1}]}',
        r'{"n": "{}", "n": true, "back\\": null}',
        "{}",
        "[]",
    )
    assert collect_multiset(
        profile_json_fields(lines_df).select("field", "json_type", "share")
    ) == {
        (field, json_type, 1 / 3): 1
        for field, json_type in [
            ("v2", "string"),
            ("n", "number"),
            ("é", "string"),
            ("list", "array"),
            ("n", "boolean"),
            ("back\\", "null"),
        ]
    }


def test_unmatched_listens_are_classified_by_cause(spark):
    expected_causes = {
        (unicodedata.normalize("NFD", " ZOË"), "one  more"): "spelling",
        ("zoë", "Other"): "unknown_title",
        ("Zoe", "One More"): "unknown_artist",
        ("Zoë", None): "missing_name",
    }
    listens_df = create_df(
        spark, "artist string, song string", [*expected_causes, ("Zoë", "One More")]
    )
    songs_df = create_df(
        spark, "artist_name string, title string", [("Zoë", "One More"), ("Zoë", None)]
    )
    assert {
        row[:2]: row[3]
        for row in collect_tuples(diagnose_unmatched_songs(listens_df, songs_df))
    } == expected_causes
