"""Import bronze data from an external collector, laid out as `<kind>/<day>/<any name>.json`."""

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.kinds import KINDS, EventKind
from tunelake.plans.silver import Reload, silver_from_lines
from tunelake.sources.files import HadoopFileSystem
from tunelake.sources.lake import Lake
from tunelake.workspace import run_concurrently

_DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def import_bronze(
    lake: Lake, folder: str, days: Collection[date] | None = None, zone: str = "UTC"
) -> dict[str, list[date]]:
    """Load all or selected days from `folder` into silver and return the loaded days per kind.

    Files are read in place, and the arrival day comes from the directory name. Unknown event kinds
    and other files are ignored. Each day replaces its previous output, so reruns are idempotent.
    """
    fs = HadoopFileSystem(lake.spark)
    if not fs.exists(folder):
        raise FileNotFoundError(folder)

    def import_kind(kind: EventKind) -> list[date]:
        names = fs.names(f"{folder}/{kind.name}")
        available_days = [
            date.fromisoformat(name)
            for name in names
            if re.fullmatch(_DAY_PATTERN, name)
        ]
        selected_days = [day for day in available_days if days is None or day in days]
        if selected_days:
            lines = _read_lines(
                lake, [f"{folder}/{kind.name}/{day}" for day in selected_days]
            )
            silver_df = silver_from_lines(lines, kind, lake.state_codes(), zone)
            Reload(lake.silver(kind), selected_days).apply(silver_df)
        return selected_days

    return {
        kind.name: loaded_days
        for kind, loaded_days in zip(
            KINDS, run_concurrently(lake.spark, import_kind, KINDS)
        )
    }


def _read_lines(lake: Lake, day_folders: list[str]) -> DataFrame:
    lines = lake.spark.read.text(
        day_folders, lineSep="\n", pathGlobFilter="*.{json,json.gz}"
    )
    day = F.regexp_extract(
        "_metadata.file_path", rf"/({_DAY_PATTERN})/[^/]+\z", 1
    ).cast("date")
    return lines.select(F.col("value").alias("line"), day.alias("arrival_day"))
