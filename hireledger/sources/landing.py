"""Read landed CRM data, always with an explicit schema and resolving fields by name."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.entities import SUBMITTALS
from hireledger.entities.spec import CREATED, DELIVERED, EXTRACT_DATE, MODIFIED, Entity
from hireledger.errors import ColumnMismatchError
from hireledger.folders import Folder
from hireledger.operators.conform import conform_stored
from hireledger.operators.extracts import (
    page_records,
    get_source_state,
    parse_submittals,
)
from hireledger.session import materialize
from hireledger.sources.logs import LOG_SCHEMA, read_log_lines
from hireledger.sources.tables import read_table

_PAGE_TYPES = {
    "response_id": "bigint",
    "page_no": "int",
    "total_size": "bigint",
    "done": "boolean",
}
_CORRUPT_RECORD_COLUMN = "_unreadable_line"


def _to_ddl(types: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


def get_landing_types(entity: Entity) -> dict[str, str]:
    """Return an entity's landing columns and types. Transport attributes are omitted, so they are never read."""
    if entity.name == SUBMITTALS.name:
        return _PAGE_TYPES | {
            "records": f"array<struct<{_to_ddl(entity.source_types)}>>"
        }
    audit_types = (
        {CREATED: "bigint", MODIFIED: "bigint", EXTRACT_DATE: "date"}
        if entity.dated
        else {}
    )
    return entity.source_types | audit_types


def read_extract(
    spark: SparkSession, path: str, entity: Entity, file_format: str = "parquet"
) -> DataFrame:
    """Read an entity's raw rows. The extract date may be a field or an ``extract_date=`` partition directory.

    Unknown fields are dropped. A Parquet extract with a missing field is rejected, since the nulls would create
    a new version of every record. A malformed JSON line fails the read (see ``read_json_extract``).
    """
    types = get_landing_types(entity)
    if file_format == "parquet":
        actual_columns = {name.lower() for name in spark.read.parquet(path).columns}
        if missing := set(types) - actual_columns:
            raise ColumnMismatchError(
                f"the {entity.name} extract is incomplete", missing
            )
    return spark.read.load(
        path, format=file_format, schema=_to_ddl(types), mode="FAILFAST"
    )


def read_json_extract(
    spark: SparkSession, folder: str, entity: Entity
) -> tuple[DataFrame, DataFrame]:
    """Read a folder of JSON Lines files and return the valid rows and the corrupt records (``file``, ``line``).

    The files are parsed once with the full schema, so that downstream column pruning cannot change
    which records count as corrupt.
    """
    schema = _to_ddl(get_landing_types(entity) | {_CORRUPT_RECORD_COLUMN: "string"})
    raw_df = spark.read.json(
        folder,
        schema=schema,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    is_corrupt = F.col(_CORRUPT_RECORD_COLUMN).isNotNull()
    parsed_df = materialize(
        raw_df.withColumn("_file", F.when(is_corrupt, F.col("_metadata.file_path")))
    )
    return (
        parsed_df.filter(~is_corrupt).drop(_CORRUPT_RECORD_COLUMN, "_file"),
        parsed_df.filter(is_corrupt).selectExpr(
            "_file AS file", f"{_CORRUPT_RECORD_COLUMN} AS line"
        ),
    )


def read_envelopes(
    spark: SparkSession, path: str, one_per_file: bool = False
) -> DataFrame:
    """Read raw records from JSON responses, stored one per line or, if pretty-printed, one per file."""
    schema = _to_ddl(get_landing_types(SUBMITTALS))
    return page_records(
        spark.read.json(path, schema=schema, mode="FAILFAST", multiLine=one_per_file)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read ``path``, a folder or a single file, as a stream."""
    reader = (
        spark.readStream.schema(schema).format(file_format).option("mode", "FAILFAST")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    parent, _, name = path.rstrip("/").rpartition("/")
    # The file source requires a folder or a glob, so pass a single file as a glob that matches only that file.
    return reader.load(
        f"{parent}/{{{name}}}" if Folder(spark, path).is_file() else path
    )


@dataclass(frozen=True)
class Landing:
    """A landing folder of CRM extracts (``crm_*``), warehouse dumps (``wh_*``) and shipped logs (``log_lines``).

    If ``until`` is set, extracts that landed after that date are filtered out. If ``warehouse`` is set, history
    is read from the live tables in that folder instead of from dumps.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    until: date | None = None
    warehouse: str | None = None

    def extract_path(self, entity: Entity) -> str:
        name = "submittal_pages" if entity.name == SUBMITTALS.name else entity.name
        return f"{self.folder}/crm_{name}.{self.file_format}"

    def dump_path(self, entity: Entity) -> str:
        return (
            f"{self.warehouse}/{entity.name}"
            if self.warehouse
            else f"{self.folder}/wh_{entity.name}.parquet"
        )

    @property
    def log_path(self) -> str:
        return f"{self.folder}/log_lines.parquet"

    def extract(self, entity: Entity) -> DataFrame:
        """Read the entity's raw rows, or the response pages for submittals."""
        df = read_extract(
            self.spark, self.extract_path(entity), entity, self.file_format
        )
        return (
            df.filter(F.col(EXTRACT_DATE) <= self.until)
            if self.until and entity.dated
            else df
        )

    def extract_or_nothing(self, entity: Entity) -> DataFrame:
        """Like ``extract``, but return an empty DataFrame instead of raising if the entity has no landed files."""
        if any(
            not name.startswith(("_", "."))
            for name in Folder(self.spark, self.extract_path(entity)).names()
        ):
            return self.extract(entity)
        return self.spark.read.schema(_to_ddl(get_landing_types(entity))).parquet()

    def stream(self, entity: Entity, files_per_batch: int | None = None) -> DataFrame:
        """Stream the entity's raw rows. A missing delivery date defaults to the file modification time."""
        schema = _to_ddl(get_landing_types(entity) | {DELIVERED: "date"})
        df = stream_files(
            self.spark,
            self.extract_path(entity),
            schema,
            self.file_format,
            files_per_batch,
        )
        return df.withColumn(
            DELIVERED,
            F.expr(
                f"coalesce(timestamp({DELIVERED}), _metadata.file_modification_time)"
            ),
        )

    def source(
        self, entity: Entity, *columns: str, on: date | None = None
    ) -> DataFrame:
        """Return each record's latest typed row, as of ``on`` if given, with its key and ``columns`` (default: all)."""
        projected_entity = entity.only(columns) if columns else entity
        return get_source_state(self.extract(projected_entity), projected_entity, on)

    def submittals(self, *columns: str) -> DataFrame:
        """Return the id and ``columns`` of all submittals, keeping duplicates (safe for minimums and distinct counts).

        Spark cannot prune an exploded array down to multiple fields, so the read schema declares only these.
        """
        projected_entity = SUBMITTALS.only(columns)
        return parse_submittals(self.extract(projected_entity), projected_entity)

    def dump(self, entity: Entity) -> DataFrame:
        """Read the entity's history exactly as stored."""
        return read_table(self.spark, self.dump_path(entity))

    def history(self, entity: Entity, *columns: str) -> DataFrame:
        """Read the entity's typed history with row number, key, validity dates and ``columns`` (default: all)."""
        return conform_stored(self.dump(entity), entity, columns)

    def log_lines(self) -> DataFrame:
        return read_log_lines(self.spark, self.log_path)

    def log_stream(self, files_per_batch: int | None = None) -> DataFrame:
        return stream_files(
            self.spark, self.log_path, LOG_SCHEMA, files_per_batch=files_per_batch
        )


# Query input: the path of a data folder, or a ``Landing`` to override the defaults.
Data = str | Landing


def open_data(spark: SparkSession, data: Data) -> Landing:
    return data if isinstance(data, Landing) else Landing(spark, str(data))
