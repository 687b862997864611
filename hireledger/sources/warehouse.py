"""Warehouse layout: a folder of committed tables, rejected rows, exports and streaming checkpoints."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.entities import Entity
from hireledger.folders import Folder
from hireledger.operators.conform import conform_stored
from hireledger.operators.versions import is_open, open_versions
from hireledger.session import Action, run_concurrently, make_scratch_path
from hireledger.sources.landing import Data, Landing, open_data
from hireledger.sources.tables import Staged, Table, ExtractedRows

log = logging.getLogger(__name__)

_OPEN, _CLOSED = "open", "closed"
# Prefixes of the daily partitions for versions that a merge has closed, or replaced on their effective date.
_CLOSED_ON = "closed-on-"
_REPLACED_ON = "_replaced-on-"

# Each day's landed row count at merge time, or None where a stream tracks the files instead.
LoadedDays = dict[date, int | None]


def _partition_by_end_date() -> Column:
    return F.when(is_open(), _OPEN).otherwise(_CLOSED)


class History:
    """An entity's SCD Type 2 history table and load progress, with open and closed versions in separate partitions.

    A load rewrites the open partition, which is bucketed by key, and adds the versions it closes as a daily
    partition. Nightly cost therefore scales with the number of records, not the length of the history, and a merge
    can be rolled back when an earlier day arrives late. Any other rewrite finalizes (settles) all earlier merges.
    """

    def __init__(self, table: Table, entity: Entity):
        self.table = table
        self.entity = entity

    @property
    def loaded_days(self) -> LoadedDays:
        """The days whose batches have been merged."""
        return {
            date.fromisoformat(day): count
            for day, count in (self.table.notes.get("loaded_days") or {}).items()
        }

    @property
    def loaded_through(self) -> date | None:
        """The latest date in ``loaded_days``. Earlier days may have been skipped."""
        return max(self.loaded_days, default=None)

    @property
    def first_load(self) -> date:
        """The date of the initial full extract, which covers all earlier days."""
        return self._noted_day("first_load")

    @property
    def merged_through(self) -> date:
        """The latest date for which anything has been merged, including repairs."""
        return self._noted_day("merged_through")

    @cached_property
    def settled_row_no(self) -> int:
        """The high-water mark of finalized row numbers. Versions above it come from merges that can be rolled back."""
        stored_row_no = self._noted_row_no()
        return (
            self.table.read().selectExpr("coalesce(max(row_no), 0)").first()[0]
            if stored_row_no is None
            else stored_row_no
        )

    @property
    def is_migrated(self) -> bool:
        """Whether every version is typed and stored in the correct partition, as it is after any load."""
        return self.table.parts.keys() <= {_OPEN, *self._closed_parts()}

    def can_undo(self, day: date) -> bool:
        """Return whether there are merges for ``day`` or later that can still be rolled back."""
        return self._noted_row_no() is not None and day <= self.merged_through

    def read(self, *columns: str) -> DataFrame:
        """Read all versions, typed, with row number, key, validity dates and ``columns`` (default: all)."""
        return conform_stored(self.table.read(), self.entity, columns)

    def read_active(self) -> DataFrame:
        """Read the open versions and any unmigrated rows. These are the rows that ``replace_active`` replaces."""
        return conform_stored(
            self.table.read(without=self._closed_parts()), self.entity
        )

    def read_closed_since(self, day: date) -> DataFrame:
        """Read the versions closed or replaced by merges for ``day`` or later."""
        return self.table.read_parts(self._dated_parts(day))

    def take_out(self, keys_df: DataFrame) -> ExtractedRows:
        """Extract the open versions matching the materialized keys, and stage the other open ones for ``put_back``.

        This is a load's only full scan of the open versions. Later steps scale with the batch size.
        """

        def conform_open_versions(df: DataFrame) -> DataFrame:
            return open_versions(conform_stored(df, self.entity))

        extracted, _ = run_concurrently(
            self.table.spark,
            lambda: self.table.take_out(
                keys_df,
                self.entity.key,
                conform_open_versions,
                _OPEN,
                self._closed_parts(),
            ),
            lambda: self.settled_row_no,
        )
        return extracted

    def stage_unsorted(self) -> Staged:
        """Stage the typed, closed versions from ``read_active`` for a later commit. Migrated history has none."""
        return (
            []
            if self.is_migrated
            else self.table.stage(self.read_active().filter(~is_open()), _CLOSED)
        )

    def put_back(
        self,
        versions_df: DataFrame,
        extracted: ExtractedRows,
        staged_closed: Staged,
        days: Collection[date],
        newly_loaded: LoadedDays,
        reprocessed_since: date | None,
        concurrent_actions: Sequence[Action],
    ) -> None:
        """Commit a merge of ``days``, replacing the extracted rows and versions closed since ``reprocessed_since``."""
        part_prefix = F.when(
            F.col("end_date") < F.col("effective_date"), _REPLACED_ON
        ).otherwise(_CLOSED_ON)
        self.table.replace(
            versions_df,
            F.when(is_open(), _OPEN).otherwise(
                F.concat(part_prefix, F.date_add("end_date", 1).cast("string"))
            ),
            keep=self._closed_parts()
            - self._dated_parts(reprocessed_since or date.max),
            staged=extracted.rest + staged_closed,
            buckets=extracted.buckets,
            notes={
                "loaded_days": {
                    str(day): count
                    for day, count in sorted((self.loaded_days | newly_loaded).items())
                },
                "merged_through": str(max([self.merged_through, *days])),
                "settled_row_no": self.settled_row_no,
            },
            alongside=concurrent_actions,
        )

    def replace_active(
        self, versions_df: DataFrame, staged_closed: Staged | None = None
    ) -> int:
        """Replace the rows of ``read_active`` with typed versions and any data staged by ``stage_unsorted``."""
        closed_parts = [
            part for part in self._dated_parts() if part.startswith(_CLOSED_ON)
        ]
        consolidated = [
            (_CLOSED, folder)
            for part in sorted(closed_parts)
            for folder in self.table.parts[part]
        ]
        return self.replace(
            versions_df, keep=[_CLOSED], staged=consolidated + (staged_closed or [])
        )

    def replace(
        self,
        versions_df: DataFrame,
        notes: dict[str, Any] | None = None,
        **options: Any,
    ) -> int:
        """Overwrite the table with typed versions. ``options`` are passed to ``Table.replace``."""
        return self.table.replace(
            versions_df,
            _partition_by_end_date(),
            notes={"settled_row_no": None} | (notes or {}),
            **options,
        )

    def start(self, versions_df: DataFrame, day: date, **options: Any) -> int:
        """Initialize history with the versions of a full extract, replacing any existing rows."""
        notes = {
            "first_load": str(day),
            "loaded_days": {str(day): None},
            "merged_through": None,
        }
        return self.replace(versions_df, notes, **options)

    def go_back(self, versions_df: DataFrame, day: date) -> int:
        """Roll history back to the given versions as of ``day``, so that later days are pending again."""
        notes = {
            "first_load": str(min(self.first_load, day)),
            "loaded_days": {
                str(loaded_day): count
                for loaded_day, count in self.loaded_days.items()
                if loaded_day <= day
            },
            "merged_through": str(min(self.merged_through, day)),
        }
        return self.replace(versions_df, notes)

    def settle(self) -> None:
        """Compact the small daily partitions of closed versions into one folder, which finalizes their merges."""
        if daily_parts := self._dated_parts():
            other_parts = self.table.parts.keys() - daily_parts
            self.replace(self.table.read(without=other_parts), keep=other_parts)

    def _noted_day(self, name: str) -> date:
        return date.fromisoformat(self.table.notes.get(name) or str(date.min))

    def _noted_row_no(self) -> int | None:
        return self.table.notes.get("settled_row_no") if self.is_migrated else None

    def _dated_parts(self, since: date = date.min) -> set[str]:
        daily_parts = (
            part
            for part in self.table.parts
            if part.startswith((_CLOSED_ON, _REPLACED_ON))
        )
        return {
            part
            for part in daily_parts
            if date.fromisoformat(part.partition("-on-")[2]) >= since
        }

    def _closed_parts(self) -> set[str]:
        return {_CLOSED, *self._dated_parts()}


@dataclass(frozen=True)
class Warehouse:
    """A folder of tables. Each call reopens the table at its latest commit."""

    spark: SparkSession
    root: str

    def adopt_dumps(self, source: Landing, *entities: Entity) -> None:
        """Register existing history dumps as tables without copying them. The first load migrates them."""
        for entity in entities:
            self.table(entity.name).adopt(source.dump_path(entity))

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}")

    def table_names(self) -> list[str]:
        return sorted(
            name
            for name in Folder(self.spark, self.root).names()
            if self.table(name).exists
        )

    def history(self, entity: Entity) -> History:
        return History(self.table(entity.name), entity)

    def rejects(self, entity: Entity) -> Table:
        """Return the table of rows rejected by loads, each with its ``reject_reason``."""
        return self.table(f"{entity.name}_rejects")

    def reject(self, entity: Entity, rejected_df: DataFrame) -> None:
        """Append rows to the rejects table, skipping any already written by an earlier attempt."""
        if count := self.rejects(entity).append_missing(rejected_df.drop("end_date")):
            log.warning("%s: %d rows rejected", entity.name, count)

    def changed_cells(self, entity: Entity) -> Table:
        """Return the audit table of cell-level changes made by merges, partitioned by ``run_date``."""
        return self.table(f"{entity.name}_changed_cells")

    @property
    def exports(self) -> str:
        return f"{self.root}/exports"

    def progress(self, stream_name: str) -> str:
        """Return a stream's checkpoint location."""
        return f"{self.root}/streams/{stream_name}"


def trial(
    spark: SparkSession, data: Data, *entities: Entity
) -> tuple[Landing, Warehouse]:
    """Return the landing source and a new warehouse in the shared scratch folder, seeded with its history."""
    source = open_data(spark, data)
    target = Warehouse(spark, make_scratch_path(spark, "warehouse"))
    target.adopt_dumps(source, *entities)
    return source, target
