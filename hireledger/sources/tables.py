"""Parquet tables with atomic commits.

Spark cannot overwrite a folder that it is reading, and any overwrite can expose partial results to readers. So
each write goes to a new folder under ``data/``, and a commit then lists the folders that make up the table. An
interrupted run leaves only uncommitted files. Nothing is ever deleted or rewritten in place.

Folders are grouped into named partitions (``parts``), so that a job can replace one and leave the rest untouched.
A partition whose name starts with ``_`` is hidden from readers.
"""

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireledger.errors import ColumnMismatchError, TableExistsError, TableNotFoundError
from hireledger.folders import Folder
from hireledger.operators.relational import union_batches, upsert
from hireledger.session import Action, observe, run_concurrently, get_materialized_bytes
from hireledger.sources.buckets import Buckets
from hireledger.sources.commits import COMMITS, CommitLog

PART = "part"
_EXTRACTED = "taken"

# Data that is written but not committed, as (partition name, folder relative to the table) pairs.
Staged = list[tuple[str, str]]


@dataclass(frozen=True)
class ExtractedRows:
    """The stored ``rows`` matching a set of keys, the staged ``rest``, and the ``buckets`` to use for new rows."""

    rows: DataFrame
    rest: Staged
    buckets: Buckets


class Table:
    """A snapshot of a table at the time it was opened, plus any later writes made through this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._log = CommitLog(spark, path)

    @property
    def exists(self) -> bool:
        return self._log.latest is not None

    @property
    def parts(self) -> dict[str, list[str]]:
        """The folders of each partition."""
        return self._log.latest["parts"] if self.exists else {}

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata that jobs have committed with the data, such as load progress."""
        return self._log.latest["notes"] if self.exists else {}

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise TableNotFoundError(f"no table has been published at {self.path}")
        return StructType.fromJson(self._log.latest["schema"])

    def read(self, without: Collection[str] = ()) -> DataFrame:
        """Read all visible partitions except those in ``without``."""
        return self.read_parts(
            part
            for part in self.parts
            if part not in without and not part.startswith("_")
        )

    def read_parts(self, parts: Iterable[str]) -> DataFrame:
        """Read the given partitions, ignoring any that do not exist."""
        return self.spark.read.schema(self.schema).parquet(*self._paths(parts))

    def locate(self, folder: str) -> str:
        """Resolve a data folder's path. The table's own folders are relative; external ones have a URI scheme."""
        return folder if ":" in folder else f"{self.path}/{folder}"

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table or, if it does not exist, return an empty DataFrame with the schema of ``template_df``."""
        return self.read() if self.exists else template_df.limit(0)

    def require_absent(self) -> None:
        """Raise ``TableExistsError`` if the path holds a table, or anything but files from an interrupted write."""
        if self.exists or set(Folder(self.spark, self.path).names()) - {
            "data",
            COMMITS,
        }:
            raise TableExistsError(f"a table already exists at {self.path}")

    def adopt(self, path: str) -> None:
        """Create the table as a shallow clone of Parquet files or another table. No files are copied or modified."""
        self.require_absent()
        source = Table(self.spark, Folder(self.spark, path).absolute())
        if source.exists:
            parts = {
                part: [source.locate(folder) for folder in folders]
                for part, folders in source.parts.items()
            }
            self._commit(source.schema, parts, source.notes)
        else:
            self._commit(
                self.spark.read.parquet(path).schema, {"rows": [source.path]}, {}
            )

    def declare(self, schema: str) -> None:
        """Create an empty table with the given DDL schema."""
        self.require_absent()
        self._commit(StructType.fromDDL(schema), {}, {})

    def create(self, rows: DataFrame) -> int:
        """Create the table from ``rows``. If it already exists, raise ``TableExistsError`` and change nothing."""
        self.require_absent()
        return self.replace(rows)

    def stage(
        self, rows: DataFrame, part: str | Column, buckets: Buckets | None = None
    ) -> Staged:
        """Write rows to a new, uncommitted folder. With ``buckets``, they must already be repartitioned to match.

        ``part`` is the target partition name, or a column expression that computes it for each row.
        """
        folder = f"data/{uuid.uuid4().hex}{buckets.tag if buckets else ''}"
        writer = (
            rows.write
            if isinstance(part, str)
            else rows.withColumn(PART, part).write.partitionBy(PART)
        )
        if buckets:
            buckets.save(
                self.spark,
                writer,
                Folder(self.spark, f"{self.path}/{folder}").absolute(),
            )
        else:
            writer.parquet(f"{self.path}/{folder}")
        return (
            [(part, folder)]
            if isinstance(part, str)
            else list(self._parts_in(folder).items())
        )

    def take_out(
        self,
        batch_df: DataFrame,
        key: str,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        part: str = "rows",
        without: Collection[str] = (),
    ) -> ExtractedRows:
        """Extract the rows matching a materialized batch's keys in one scan, skipping the partitions in ``without``.

        Unmatched rows are staged as ``part``. ``transform`` is applied to all rows first. Only the batch's keys
        and any folders that are not yet bucketed are shuffled.
        """
        paths = self._paths(self.parts.keys() - without)
        reader = self.spark.read.schema(self.schema)
        buckets = Buckets.fitting(
            key,
            get_materialized_bytes(batch_df)
            + sum(Folder(self.spark, path).size() for path in paths),
            paths,
        )
        unbucketed_paths = [path for path in paths if buckets.tag not in path]
        bucketed_dfs = [
            transform(buckets.read(self.spark, path, self.schema))
            for path in paths
            if path not in unbucketed_paths
        ]
        if unbucketed_paths or not bucketed_dfs:
            bucketed_dfs.append(
                buckets.deal(transform(reader.parquet(*unbucketed_paths)))
            )
        keys_df = (
            buckets.deal(batch_df.select(key))
            .distinct()
            .withColumn(PART, F.lit(_EXTRACTED))
            .hint("shuffle_hash")
        )
        tagged_df = union_batches(
            *(df.join(keys_df, key, "left") for df in bucketed_dfs)
        )
        staged = self.stage(tagged_df, F.coalesce(PART, F.lit(part)), buckets)
        matched_paths = [
            self.locate(folder) for name, folder in staged if name == _EXTRACTED
        ]
        staged_unmatched = [
            (name, folder) for name, folder in staged if name != _EXTRACTED
        ]
        return ExtractedRows(
            self.spark.read.schema(bucketed_dfs[0].schema).parquet(*matched_paths),
            staged_unmatched,
            buckets,
        )

    def replace(
        self,
        rows: DataFrame,
        part: str | Column = "rows",
        *,
        keep: Collection[str] = (),
        staged: Staged | None = None,
        buckets: Buckets | None = None,
        notes: dict[str, Any] | None = None,
        alongside: Sequence[Action] = (),
    ) -> int:
        """Replace all partitions except those in ``keep`` with ``rows`` and any previously ``staged`` data.

        The ``alongside`` actions run concurrently with the write, and nothing is committed unless they
        succeed. Returns the row count of ``rows``.
        """
        observed_df, observation = observe(
            buckets.deal(rows) if buckets else rows, rows=F.expr("count(*)")
        )
        written, *_ = run_concurrently(
            self.spark, lambda: self.stage(observed_df, part, buckets), *alongside
        )
        self.publish(rows.schema, [*(staged or ()), *written], keep, notes)
        return observation.get["rows"]

    def publish(
        self,
        schema: StructType,
        staged: Staged,
        keep: Collection[str] = (),
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Commit staged data, replacing all partitions except those in ``keep``."""
        parts = {
            name: list(folders) for name, folders in self.parts.items() if name in keep
        }
        for name, folder in staged:
            parts.setdefault(name, []).append(folder)
        self._commit(schema, parts, notes or {})

    def upsert(
        self,
        batch_df: DataFrame,
        key: str,
        order_by: Sequence[str] = (),
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Upsert a materialized batch in a single commit and return the rows previously stored for its keys."""
        if not self.exists:
            self.replace(batch_df)
            return batch_df.limit(0)
        extracted = self.take_out(batch_df, key, transform)
        self.replace(
            upsert(extracted.rows, batch_df, key, order_by),
            staged=extracted.rest,
            buckets=extracted.buckets,
        )
        return extracted.rows

    def append(self, rows: DataFrame) -> int:
        """Append rows by column name without rewriting existing files, and return the number appended.

        An extra ``index`` column is dropped. Any other difference in columns raises ``ColumnMismatchError``.
        """
        if self.exists:
            expected = set(self.schema.names)
            actual = set(rows.columns)
            if expected - actual or actual - expected - {"index"}:
                raise ColumnMismatchError(
                    f"cannot append to {self.path}",
                    expected - actual,
                    actual - expected - {"index"},
                )
            rows = rows.to(self.read().schema)
        return self.replace(rows, keep=self.parts)

    def append_missing(self, rows: DataFrame) -> int:
        """Append only the rows not already in the table, so that reruns are idempotent. ``rows`` must be distinct."""
        return self.append(
            rows.subtract(self.read().select(*rows.columns)) if self.exists else rows
        )

    def append_daily(self, daily_df: DataFrame, run_date: date) -> None:
        """Upsert the row for ``run_date`` into a time series keyed by ``effective_date``."""
        other_days_df = self.read_or_empty(daily_df).filter(
            F.col("effective_date") != run_date
        )
        self.replace(other_days_df.unionByName(daily_df))

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the latest commit: replaced data, and interrupted or in-progress writes."""
        referenced = {folder for folders in self.parts.values() for folder in folders}
        written = []
        for name in Folder(self.spark, f"{self.path}/data").names():
            written += self._parts_in(f"data/{name}").values() or [f"data/{name}"]
        return sorted(
            self.locate(folder) for folder in written if folder not in referenced
        )

    def _parts_in(self, folder: str) -> dict[str, str]:
        names = Folder(self.spark, f"{self.path}/{folder}").names()
        return {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in names
            if name.startswith(f"{PART}=")
        }

    def _paths(self, parts: Iterable[str]) -> list[str]:
        root = Folder(self.spark, self.path).absolute()
        folders = (
            folder for part in sorted(parts) for folder in self.parts.get(part, ())
        )
        return [folder if ":" in folder else f"{root}/{folder}" for folder in folders]

    def _commit(
        self, schema: StructType, parts: dict[str, list[str]], notes: dict[str, Any]
    ) -> None:
        self._log.publish(
            {"schema": schema.jsonValue(), "parts": parts, "notes": self.notes | notes}
        )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed table at ``path``, falling back to plain Parquet files."""
    table = Table(spark, path)
    return table.read() if table.exists else spark.read.parquet(path)
