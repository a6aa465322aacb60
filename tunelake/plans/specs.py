"""Build custom rollups from user-defined specifications."""

import json
import re
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql.types import DataType, FloatType

from tunelake.kinds import GOLD_COLUMNS, KINDS
from tunelake.plans.rollups import store_rollup
from tunelake.schemas import DATE, DOUBLE, LONG, TEXT, schema_of
from tunelake.sources.files import HadoopFileSystem
from tunelake.sources.lake import Lake
from tunelake.sources.table import Partition, Table

TYPES = {"string": TEXT, "long": LONG, "float": FloatType(), "double": DOUBLE}
SOURCES = {"gold/listen": GOLD_COLUMNS} | {
    f"silver/{k.name}": k.silver_columns for k in KINDS
}


@dataclass(frozen=True)
class RollupSpec:
    """Rollup definition: a `name`, a `source` in `SOURCES` and `dimensions` mapped to `TYPES`."""

    name: str
    source: str
    dimensions: Mapping[str, str]

    def __post_init__(self):
        reserved_names = {f"{kind.name}_hourly" for kind in KINDS}
        if (
            not re.fullmatch(r"[A-Za-z][\w-]*", self.name)
            or self.name in reserved_names
        ):
            raise ValueError(f"a rollup cannot be named {self.name!r}")
        if self.source not in SOURCES:
            raise ValueError(
                f"unknown source {self.source!r}; choose from {', '.join(SOURCES)}"
            )
        for dimension, dtype in self.dimensions.items():
            if dimension == "date_id" or dimension not in SOURCES[self.source]:
                raise ValueError(f"{self.source} has no dimension {dimension!r}")
            if dtype not in TYPES:
                raise ValueError(
                    f"unknown type {dtype!r}; choose from {', '.join(TYPES)}"
                )

    @classmethod
    def from_json(cls, text: str) -> "RollupSpec":
        """Parse `{"name": "by_year", "source": "gold/listen", "dimensions": {"year": "long"}}`."""
        return cls(**json.loads(text))

    def types(self) -> dict[str, DataType]:
        return {dimension: TYPES[dtype] for dimension, dtype in self.dimensions.items()}

    def table(self, lake: Lake) -> Table:
        schema = schema_of("event_hour", **self.types(), count=LONG, date_id=DATE)
        return lake.table(f"rollups/{self.name}", schema)


def build_from_spec(
    lake: Lake, spec: RollupSpec, days: Collection[Partition], replace: bool = False
) -> set[Partition]:
    """Append hourly counts for `days` to the rollup, or overwrite those days if `replace` is set.

    Values that cannot be cast to their dimension's type become null. The spec is stored with the
    rollup, and a different spec with the same name is rejected.
    """
    rollup, spec_dict = spec.table(lake), asdict(spec)
    if rollup.setting("spec", spec_dict) != spec_dict:
        raise ValueError(
            f"the rollup {spec.name} exists with another source or other dimensions"
        )
    layer, kind = spec.source.split("/")
    source = lake.gold() if layer == "gold" else lake.silver(kind)
    return store_rollup(source, rollup, days, replace)


def load_spec(lake: Lake, name: str) -> RollupSpec:
    """Load the spec that the named rollup was built from."""
    fs = HadoopFileSystem(lake.spark)
    spec_path = f"{lake.root}/rollups/{name}/_settings/spec.json"
    if not fs.exists(spec_path):
        raise ValueError(
            f"no rollup named {name!r} has been built from a specification"
        )
    return RollupSpec.from_json(fs.read_note(spec_path))
