"""Silver tables with an index from arrival days to event day partitions."""

import json
from collections.abc import Collection, Iterable
from datetime import date
from hashlib import sha256
from itertools import groupby

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tunelake.functions.time import is_in_days
from tunelake.sources.table import Partition, Table


class SilverTable(Table):
    """A table that indexes each write's (arrival day, event day) pairs by month before commit.

    The index lets a reload find previously loaded rows without a full table scan.
    """

    def days_fed_by(self, arrival_days: Collection[date]) -> set[Partition]:
        """Return the event day partitions that contain rows from the given arrival days."""
        self.recover()
        self._note_earlier_rows()
        requested_days = set(map(str, arrival_days))
        indexed_event_days = set()
        for month in {day[:7] for day in requested_days} & set(
            self._files.names(f"{self.path}/_arrivals")
        ):
            folder = f"{self.path}/_arrivals/{month}"
            for name in self._files.names(folder):
                if name.endswith(".json"):
                    day_pairs = json.loads(self._files.read_note(f"{folder}/{name}"))
                    indexed_event_days.update(
                        day for arrival, day in day_pairs if arrival in requested_days
                    )
        if not indexed_event_days:
            return set()
        # Check against the data: entries may be stale after an aborted write or an overwrite.
        candidates = self.read(
            date.fromisoformat(day) if day else None for day in indexed_event_days
        )
        return self.partitions_of(
            candidates.filter(is_in_days("arrival_day", arrival_days))
        )

    def _write(self, rows: DataFrame, *options: str) -> set[Partition]:
        self._note_earlier_rows()
        observation = Observation()
        written_partitions = super()._write(
            rows.observe(observation, _collect_day_pairs()), *options
        )
        self._note(observation.get["pairs"])
        return written_partitions

    def _note_earlier_rows(self) -> None:
        """Backfill the index with a one-time scan if another writer created the table."""
        marker_path = f"{self.path}/_arrivals/complete"
        if not self._files.exists(marker_path):
            if self._folders():
                self._note(self.read().agg(_collect_day_pairs()).first()["pairs"])
            self._files.write_note(marker_path, "")

    def _note(self, day_pairs: Iterable[tuple[str, str]]) -> None:
        sorted_pairs = sorted(tuple(pair) for pair in day_pairs if pair[0])
        for month, month_pairs in groupby(sorted_pairs, key=lambda pair: pair[0][:7]):
            payload = json.dumps(list(month_pairs))
            index_path = f"{self.path}/_arrivals/{month}/{sha256(payload.encode()).hexdigest()}.json"
            if not self._files.exists(index_path):
                self._files.write_note(index_path, payload)


def _collect_day_pairs() -> Column:
    day_cols = (
        F.nvl(F.col(name).cast("string"), F.lit(""))
        for name in ("arrival_day", "date_id")
    )
    return F.collect_set(F.struct(*day_cols)).alias("pairs")
