"""Data dictionary that defines a single type for each stored column across all tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Fields common to all four logs. Timestamps are epoch milliseconds; zip is a string to preserve
# leading zeros.
SHARED_FIELDS = {
    "ts": LONG,
    "sessionId": LONG,
    "itemInSession": INT,
    "userId": LONG,
    "firstName": TEXT,
    "lastName": TEXT,
    "gender": TEXT,
    "registration": LONG,
    "level": TEXT,
    "city": TEXT,
    "zip": TEXT,
    "state": TEXT,
    "lon": DOUBLE,
    "lat": DOUBLE,
    "userAgent": TEXT,
}

EVENT_FIELDS = SHARED_FIELDS | {
    "auth": TEXT,
    "artist": TEXT,
    "song": TEXT,
    "duration": DOUBLE,
    "page": TEXT,
    "method": TEXT,
    "status": INT,
    "success": BOOLEAN,
}

# Song catalog columns, in the order they appear in the delivered CSV files.
SONG_FIELDS = {
    "song_id": TEXT,
    "artist_name": TEXT,
    "title": TEXT,
    "album": TEXT,
    "track_length": DOUBLE,
    "year": INT,
    "key": INT,
    "key_confidence": DOUBLE,
    "loudness": DOUBLE,
    "song_hotttnesss": DOUBLE,
    "tempo": DOUBLE,
}

_COLUMNS = {
    **EVENT_FIELDS,
    **SONG_FIELDS,
    "tag": TEXT,
    "received_ts": LONG,
    "stateCode": TEXT,
    "stateName": TEXT,
    "arrival_day": DATE,
    "date_id": DATE,
    "event_hour": TIMESTAMP,
    "bucket": INT,
    "count": LONG,
    "kind": TEXT,
    "line_id": LONG,
    "line": TEXT,
    "log_dir": TEXT,
    "file_name": TEXT,
    "reason": TEXT,
}

# Overrides for dimensions where dashboards expect a different type than is stored upstream.
DIMENSION_TYPES = {
    "success": TEXT,
    "status": FloatType(),
    "year": FloatType(),
    "key": FloatType(),
}


def schema_of(*names: str, **extra_columns: DataType) -> StructType:
    """Build a schema from data dictionary columns, followed by table-specific columns."""
    columns = {name: _COLUMNS[name] for name in names} | extra_columns
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def dimension_type(name: str) -> DataType:
    """Return a column's type when it is used as an hourly rollup dimension."""
    return DIMENSION_TYPES.get(name, _COLUMNS[name])
