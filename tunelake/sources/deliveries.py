"""Song catalog deliveries: CSV files with a header row and one record per line."""

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tunelake.functions.text import (
    is_blank,
    extract_timestamp_prefix,
    strip_timestamp_prefix,
)
from tunelake.functions.values import finite_or_null
from tunelake.schemas import DOUBLE, INT, LONG, SONG_FIELDS, TEXT, schema_of
from tunelake.sources.files import HadoopFileSystem
from tunelake.sources.literals import create_empty_df

_log = logging.getLogger(__name__)

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(SONG_FIELDS) - 1}}}\z"
)
_HEADER_PATTERN = (
    r"\A\x{FEFF}?" + ",".join(f'(?:{name}|"{name}")' for name in SONG_FIELDS) + r"\z"
)
_NUMBER_PATTERNS = {
    INT: r"\A *[+-]?[0-9]+ *\z",
    DOUBLE: r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]+)? *\z",
}


def read_deliveries(
    spark: SparkSession, input_dir: str, stamped: bool = False
) -> tuple[DataFrame, list[str]]:
    """Return the lines of the CSV files in a folder, and the names of any rejected files.

    A large delivery may be a folder of part files. `sequence` orders lines by file modification
    time, then by position in the file. If `stamped` is true, `sequence` is instead taken from
    each line's tab-separated timestamp prefix.
    """
    fs = HadoopFileSystem(spark)
    if not fs.exists(input_dir):
        raise FileNotFoundError(input_dir)
    names = [name for name in fs.names(input_dir) if not name.startswith(("_", "."))]
    rejected_files = [name for name in names if not name.endswith("csv")]
    for name in rejected_files:
        _log.warning("refused %s: its name doesn't end in csv", name)
    paths = [
        f"{input_dir}/{_escape_glob(name)}" for name in names if name.endswith("csv")
    ]
    if not paths:
        return (
            create_empty_df(spark, schema_of("file_name", "line", sequence=LONG)),
            rejected_files,
        )
    lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
        F.struct(
            "_metadata.file_modification_time",
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("row"),
        ).alias("sequence"),
    )
    if stamped:
        lines = lines.withColumns(
            {
                "sequence": extract_timestamp_prefix("line"),
                "line": strip_timestamp_prefix("line"),
            }
        )
    return lines, rejected_files


def _escape_glob(name: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", name)


def _strict_cast(raw_value: Column, data_type: DataType) -> Column:
    """Cast a string column, nulling values a plain cast accepts, such as `nan`, `1d` or hex."""
    if data_type == TEXT:
        return raw_value
    number = F.when(
        raw_value.rlike(_NUMBER_PATTERNS[data_type]), raw_value.try_cast(data_type)
    )
    return finite_or_null(number) if data_type == DOUBLE else number


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Add parsed song fields and a `well_formed` flag, dropping blank lines and headers."""
    records = lines.filter(~is_blank("line") & ~F.col("line").rlike(_HEADER_PATTERN))
    records = records.withColumn("well_formed", F.col("line").rlike(_RECORD_PATTERN))
    string_schema = ", ".join(f"`{name}` string" for name in SONG_FIELDS)
    fields = F.when(
        F.col("well_formed"), F.from_csv("line", string_schema, {"escape": '"'})
    )
    return records.withColumn("_csv", fields).select(
        *records.columns,
        *(
            _strict_cast(F.col("_csv")[name], data_type).alias(name)
            for name, data_type in SONG_FIELDS.items()
        ),
    )
