"""A small synthetic snapshot that consists mostly of edge cases.

Values are sampled from short lists, so ties, duplicates, nulls and boundary values are common. Keys
are skewed: one user, session and song each account for about a third of the rows. The malformed
lines are also synthetic.
"""

import csv
import io
import json
import unicodedata
from random import Random

from tests.support import at
from tunelake.functions.time import DAY_MS, HOUR_MS, MINUTE_MS
from tunelake.kinds import KINDS
from tunelake.schemas import SONG_FIELDS

START = at("2023-10-22")
ACCENTED_NAME = "Zoë"
ARTISTS = ["Hit"] * 4 + [
    ACCENTED_NAME,
    unicodedata.normalize("NFD", ACCENTED_NAME),
    "hit",
    " Hit",
    "",
    None,
]
ARTISTS += ["A, B", "\N{MUSICAL SYMBOL G CLEF}", "\N{FULLWIDTH LATIN CAPITAL LETTER Z}"]
TITLES = ["One"] * 5 + [
    'Say "Two"',
    "one",
    "One  More",
    "one more",
    "1:2",
    "x" * 700,
    "",
    None,
]
PAGES = ["NextSong"] * 6 + [
    "Home",
    "Upgrade",
    "Submit Upgrade",
    "Help",
    "home",
    "",
    None,
]
USER_AGENTS = [
    "A/1 (Phone; OS 9)",
    '"A/2 ( PHONE )"',
    "A/3",
    "A (;x) (TV)",
    "A (open",
    "",
    None,
]
USER_AGENTS += ["x" * 4000]
ARRIVAL_DELAYS_MS = [0, 10_000, 10 * MINUTE_MS, -10 * MINUTE_MS, 3 * DAY_MS, -DAY_MS]
STATES = [
    ("CA", "California"),
    ("CA ", "Alta"),
    ("DC ", 'The "District", DC'),
    ("NY", ""),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    row_counts = {"auth": 500, "listen": 1500, "page_view": 1500, "status_change": 200}
    tables = {
        f"{kind.name}_events": _events(rng, row_counts[kind.name]) for kind in KINDS
    }
    tables["page_view_events"][0] |= {"page": "Cancel Account", "userId": 3}
    tables["page_view_events"][1] |= {"page": "Cancel Account", "userId": None}
    listens_to_copy = [row for row in tables["listen_events"] if row["userId"] == 2]
    tables["listen_events"] += [row | {"userId": -2} for row in listens_to_copy]
    tables["auth_events"] += [
        {
            "userId": 9,
            "ts": START + MINUTE_MS * minute,
            "success": False,
            "received_ts": received_ts,
        }
        for minute, received_ts in zip(
            range(-6, 6), range(START, START + 12 * DAY_MS, DAY_MS)
        )
    ]
    songs = [_random_song(rng) for _ in range(45)]
    return tables | {
        "log_lines": [
            _random_log_line(rng, *indexed_event)
            for indexed_event in enumerate(_events(rng, 900))
        ],
        "songs": songs + songs[:5],
        "song_csv_lines": [
            _random_csv_line(rng, line_id) for line_id in rng.sample(range(999), 150)
        ],
        "state_codes": [
            {"stateCode": code, "stateName": name} for code, name in STATES
        ],
    }


def _events(rng: Random, count: int) -> list[dict]:
    events = [_random_event(rng) for _ in range(count)]
    duplicates = rng.choices(events, k=count // 5)
    for row in duplicates:
        delay_ms = rng.choice([0, 0, 10_000, 9 * DAY_MS])
        events.append(row | {"received_ts": row["received_ts"] + delay_ms})
    return events


def _random_event(rng: Random) -> dict:
    choice = rng.choice
    event_ts = (
        START
        + choice([0, 0, 1, 1, 2, 7, 8, 14, 15, 28, 29]) * DAY_MS
        + choice([0, 0, 0, 5, 6, 23]) * HOUR_MS
        + choice([0, 0, 1, 10, 15, 30, 45]) * MINUTE_MS
        + choice([0, 0, 0, 1, -1])
    )
    user_id = choice([1] * 10 + [None, None, 0, 2**40, *range(2, 16)])
    variants = ["control", "trial"]
    return {
        "ts": choice([event_ts] * 20 + [None, 0, -1]),
        "received_ts": event_ts + choice(ARRIVAL_DELAYS_MS),
        "sessionId": choice([1] * 15 + [None, -5, 2**40, *range(2, 30)]),
        "itemInSession": choice(
            [None, -(2**31), 2**31 - 1, 2**14 - 1, 2**14, *range(12)]
        ),
        "userId": user_id,
        "firstName": "Made",
        "lastName": "Up",
        "gender": choice(["F", "M", "", None]),
        "registration": choice(
            [None, *(START + days * DAY_MS for days in (-365, -30, -7, 0, 9))]
        ),
        "level": choice(["free", "free", "paid", "paid", "Paid", " ", None]),
        "city": choice(["Oak", "Oak", "oak", "Oak ", "Elm", "Ash", "[Fir]", "", None]),
        "zip": choice(["01234", "99999", None]),
        "state": choice(["CA", "CA", "DC", "NY", "ca", "CA ", "ZZ", "", None]),
        "lon": choice([-120.0, -119.9, -75.0, 60.0, None]),
        "lat": choice([35.0, -35.0, 90.0, None]),
        "userAgent": choice(USER_AGENTS),
        "auth": choice(["Logged In", "Logged Out", None]),
        "artist": choice(ARTISTS),
        "song": choice(TITLES),
        "duration": choice([120.0, 120.0, 59.5, 1800.0, 0.0, -1.0, 200_000.0, None]),
        "page": choice(PAGES),
        "method": choice(["GET", "PUT", None]),
        "status": choice([200, 200, 399, 400, 404, 500, 599, 600, None]),
        "success": choice([True, False, None]),
        "tag": choice(
            [None, *variants] if user_id in (1, None) else [None, variants[user_id % 2]]
        ),
    }


def _random_log_line(rng: Random, line_id: int, event: dict) -> dict:
    fields = {
        name: value for name, value in event.items() if value is not None or line_id % 2
    }
    received_ts = fields.pop("received_ts")
    fields |= rng.choice(
        [{}] * 10
        + [
            {"ts": "1"},
            {"ts": 1.5},
            {"userId": ""},
            {"zip": 1234},
            {"city": True},
            {"lon": 7},
        ]
        + [
            {"status": 2**31},
            {"duration": "NaN"},
            {"success": "true"},
            {"sessionid": 1},
        ]
        + [{"level": {"ts": 1}}, {"gender": ["F"]}, {"client": {"page": "Nested"}}]
        + [{"sessionId": 2**63}]
    )
    line = json.dumps(fields, ensure_ascii=bool(line_id % 3))
    malformed = [
        line[:-1],
        line[:40],
        line + " x",
        line + line,
        f"[{line}]",
        line.replace('"', "'"),
    ]
    edge_cases = [f" {line}\t", "", " \t", "{}", "null", "7", "WARN"]
    line = rng.choice([line] * 30 + malformed + edge_cases)
    kind = rng.choice([kind.name for kind in KINDS] * 4 + ["heartbeat", "Listen", ""])
    log_dir = rng.choice(["web-1", "_web/2"])
    return dict(
        line_id=line_id, kind=kind, log_dir=log_dir, received_ts=received_ts, line=line
    )


def _random_song(rng: Random) -> dict:
    choice = rng.choice
    return {
        "song_id": choice([None, None, *(f"S{number}" for number in range(40))]),
        "artist_name": choice(ARTISTS),
        "title": choice(TITLES),
        "album": choice(["Back\\slash", " padded ", "#1", "", None]),
        "track_length": choice([120.0, None]),
        "year": choice([0, -4, 1999, 2000, 2009, None]),
        "key": choice([0, 5, 11, None]),
        "key_confidence": choice([0.0, 0.1, 1.0, None]),
        "loudness": choice([-5.5, -20.25, None]),
        "song_hotttnesss": choice([0.0, 0.7, None]),
        "tempo": choice([0.0, 90.0, 90.01, 140.5, None]),
    }


def _random_csv_line(rng: Random, line_id: int) -> dict:
    song = _random_song(rng) | rng.choice(
        [{}] * 6
        + [
            {"year": "199x"},
            {"year": " 1999 "},
            {"year": "1999.0"},
            {"key": "F#"},
            {"key": 2**31},
        ]
        + [
            {"tempo": "nan"},
            {"tempo": "1e999"},
            {"tempo": "1d"},
            {"loudness": " -.5e1"},
        ]
    )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(song.values())
    line = buffer.getvalue()
    header = ",".join(SONG_FIELDS)
    bom_header = "\N{ZERO WIDTH NO-BREAK SPACE}" + header
    edge_cases = [line + ",", "a,b", f'"{line}', "", " ", header, bom_header]
    line = rng.choice([line] * 12 + edge_cases)
    file_name = rng.choice(
        ["a.csv", "a.csv", "b [1]*.csv", "_ccsv", "d.csv.tmp", "e.CSV"]
    )
    return {"line_id": line_id, "file_name": file_name, "line": line}
