"""The four event kinds and their columns in each layer of the lake."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from tunelake.schemas import SHARED_FIELDS, schema_of

# User attributes retained in silver. Names, IDs and coordinates are excluded.
_VISITOR_FIELDS = ("level", "city", "state", "userAgent", "gender", "registration")

# Composite key that identifies a song in an event.
SONG_KEY = ("artist", "song")

# Catalog columns joined into gold.
SONG_ATTRIBUTES = tuple(
    "year key key_confidence loudness song_hotttnesss tempo artist_name song_id title".split()
)


@dataclass(frozen=True)
class EventKind:
    """An event log definition: its kind-specific fields, silver fields and rollup dimensions."""

    name: str
    own_fields: tuple[str, ...]
    silver_fields: tuple[str, ...]
    dimensions: tuple[str, ...]

    @property
    def fields(self) -> tuple[str, ...]:
        return (*SHARED_FIELDS, *self.own_fields)

    @property
    def schema(self) -> StructType:
        return schema_of(*self.fields)

    @property
    def silver_columns(self) -> tuple[str, ...]:
        return (*self.silver_fields, "stateName", "date_id")


AUTH = EventKind(
    name="auth",
    own_fields=("success",),
    silver_fields=("ts", *_VISITOR_FIELDS, "success"),
    dimensions=tuple(
        "level city state stateName gender success userAgent registration".split()
    ),
)
LISTEN = EventKind(
    name="listen",
    own_fields=("auth", "artist", "song", "duration"),
    silver_fields=("artist", "song", "duration", "ts", "auth", *_VISITOR_FIELDS),
    dimensions=tuple(
        "artist_name title auth level city state stateName gender song_id year userAgent "
        "registration duration key key_confidence loudness song_hotttnesss tempo".split()
    ),
)
PAGE_VIEW = EventKind(
    name="page_view",
    own_fields=("auth", "artist", "song", "duration", "page", "method", "status"),
    silver_fields=("ts", "page", "auth", "method", "status", *_VISITOR_FIELDS),
    dimensions=tuple(
        "level city stateName state gender page method status auth userAgent registration".split()
    ),
)
STATUS_CHANGE = EventKind(
    name="status_change",
    own_fields=(),
    silver_fields=("ts", *_VISITOR_FIELDS),
    dimensions=tuple(
        "level city state stateName gender userAgent registration".split()
    ),
)

KINDS = (AUTH, LISTEN, PAGE_VIEW, STATUS_CHANGE)
KIND_NAMES = tuple(kind.name for kind in KINDS)

GOLD_COLUMNS = (
    *(name for name in LISTEN.silver_columns if name not in ("artist", "song")),
    *SONG_ATTRIBUTES,
)

_KINDS_BY_NAME = {kind.name: kind for kind in KINDS} | {"status": STATUS_CHANGE}


def event_kind(kind: str | EventKind) -> EventKind:
    """Look up an event kind by name. `status` is an alias for `status_change`."""
    if isinstance(kind, EventKind):
        return kind
    if kind not in _KINDS_BY_NAME:
        raise ValueError(
            f"unknown event kind {kind!r}; choose from {', '.join(_KINDS_BY_NAME)}"
        )
    return _KINDS_BY_NAME[kind]
