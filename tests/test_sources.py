"""Test reading log lines, deliveries, the state lookup and databases. All input is synthetic."""

import os

import pytest

from tests.support import collect_multiset, create_df, collect_tuples
from tunelake.kinds import LISTEN, STATUS_CHANGE, event_kind
from tunelake.schemas import SONG_FIELDS, schema_of
from tunelake.sources.catalog import DatabaseCatalog, FolderCatalog, open_catalog
from tunelake.sources.deliveries import parse_deliveries, read_deliveries
from tunelake.sources.json_lines import parse_lines
from tunelake.sources.lake import Lake

NULL_ROW = (None, None, None, None)
EXPECTED_BY_LINE = {
    '{"ts":1,"zip":"01234","lon":-1.5,"status":200}': (1, "01234", -1.5, 200),
    ' {"status":200,"new":{"ts":5},"zip":"\\u00e9"} ': (None, "é", None, 200),
    '{"ts":"1","zip":1234,"lon":7,"status":2147483648}': (None, "1234", 7.0, None),
    '{"ts":1.0,"zip":true,"lon":"NaN","status":""}': (None, "true", None, None),
    '{"TS":1,"zip":{"a":1},"lon":1e999,"status":404}': (None, None, None, 404),
    '{"ts":1,"ts":2,"zip":["x"]}': (2, None, None, None),
    '{"zip":"{not nested}"}': (None, "{not nested}", None, None),
    '{"ts":1,"zip":"cut of': NULL_ROW,
    '{"ts":1} and more': NULL_ROW,
    '{"ts":1},{"ts":2}': NULL_ROW,
    '{"ts":1,"zip":"x"},{"ts":2}]': NULL_ROW,
    '{"ts":1},null] junk': NULL_ROW,
    '{"ts":1,"zip":"[Untitled]","x":1,"x":2}': (1, "[Untitled]", None, None),
    '{"zip":["x"],"zip":"\\u007b\\"[a"}': (None, '{"[a', None, None),
    '{"zip":"[x","zip":["[x"]}': NULL_ROW,
    '[{"ts":1}]': NULL_ROW,
    "{'ts':1}": NULL_ROW,
    "null": NULL_ROW,
}


def test_parse_lines_is_strict_and_skips_blank_lines(spark):
    lines_df = create_df(
        spark, "line string", [(line,) for line in [*EXPECTED_BY_LINE, "", " \t"]]
    )
    parsed_df = parse_lines(lines_df, schema_of("ts", "zip", "lon", "status"))
    assert {row[0]: row[1:] for row in collect_tuples(parsed_df)} == EXPECTED_BY_LINE


def test_event_kind_resolves_names_and_aliases():
    assert event_kind("listen") is LISTEN
    assert event_kind("status") is STATUS_CHANGE
    with pytest.raises(ValueError, match="heartbeat"):
        event_kind("heartbeat")


def test_state_lookup_handles_byte_order_mark(lake):
    assert dict(collect_tuples(lake.state_codes())) == {
        "CA": "California",
        "NY": "New York",
        "DC ": "Washington DC",
    }


def test_state_lookup_defaults_to_us_states_when_file_is_missing(spark, tmp_path):
    state_names = dict(collect_tuples(Lake(spark, str(tmp_path)).state_codes()))
    assert len(state_names) == 57
    assert [state_names[code] for code in ("CA", "NY", "TX")] == [
        "California",
        "New York",
        "Texas",
    ]


def test_read_deliveries_orders_by_mtime_and_rejects_invalid_files(spark, tmp_path):
    header = ",".join(SONG_FIELDS)
    oldest_csv = f'{header}\r\nS1,"A, ""B""",T,,1,2,3,4,5,6,7\r\n\r\nS2,A,T,,x,C,3,4,5,nan,7.5\r\n'
    (tmp_path / "z [old].csv").write_bytes(oldest_csv.encode("utf-8-sig"))
    os.utime(tmp_path / "z [old].csv", (1, 1))
    (tmp_path / "a.csv").write_text(f"{header}\nS3,too,short\n")
    (tmp_path / "b.csv.tmp").write_text("S4,A,T,,1,2,3,4,5,6,7\n")

    lines_df, rejected_files = read_deliveries(spark, str(tmp_path))
    records_df = parse_deliveries(lines_df).orderBy("sequence")
    assert rejected_files == ["b.csv.tmp"]
    assert collect_tuples(
        records_df.select("well_formed", "artist_name", "album", "year", "tempo")
    ) == [
        (True, 'A, "B"', None, 2, 7.0),
        (True, "A", None, None, 7.5),
        (False, None, None, None, None),
    ]


def test_missing_folders_raise_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_deliveries(spark, str(tmp_path / "missing"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        FolderCatalog(spark, str(tmp_path / "missing")).read()


def test_plain_parquet_catalog_is_read_only(spark, tmp_path):
    songs_df = create_df(spark, "songs", [{"song_id": "S1"}])
    songs_df.write.parquet(str(tmp_path / "export"))
    catalog = FolderCatalog(spark, str(tmp_path / "export"))
    with pytest.raises(ValueError, match="only be read"):
        catalog.append(songs_df)
    assert collect_multiset(catalog.read()) == collect_multiset(songs_df)


def test_open_catalog_selects_backend_by_location(spark):
    assert isinstance(
        open_catalog(spark, "jdbc:postgresql://db.invalid/music"), DatabaseCatalog
    )
    assert isinstance(open_catalog(spark, "/data/catalog"), FolderCatalog)
