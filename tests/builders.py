"""Builders for small test extracts, dumps and logs. All data is synthetic."""

import os
from collections.abc import Iterable
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hireledger.entities import SUBMITTALS, Entity
from hireledger.functions.instants import epoch_ms
from hireledger.sources.landing import Landing

DAY = date(2025, 10, 28)
OPEN_END = date(9999, 12, 31)

# Noon UTC on 2024-06-01, in epoch milliseconds and in the dump format (Eastern time).
OLD_CREATED_MS = epoch_ms(date(2024, 6, 1), 12)
STORED_CREATED_DATES = {
    "created_date_dt": "6/1/2024",
    "created_date_ts": "2024-06-01 08:00:00",
}

_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}
_ATTRIBUTES = ("attributes", pa.struct([("type", pa.string()), ("url", pa.string())]))


def day(offset: int) -> date:
    return DAY + timedelta(offset)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def record(entity: Entity, key: str | None, **values) -> dict:
    """Build a raw source record from ``values`` keyed by warehouse column name."""
    source_names = {field.name: field.source for field in entity.fields}
    return {
        "id": key,
        **{source_names.get(name, name): value for name, value in values.items()},
    }


def make_extract_row(
    entity: Entity,
    key: str,
    on: int = 0,
    landed: int | None = None,
    minute: int = 0,
    **values,
) -> dict:
    """Build an extract row modified in the window of ``day(on)``. It lands that day unless ``landed`` is set."""
    date_fields = {
        "createddate": OLD_CREATED_MS,
        "lastmodifieddate": epoch_ms(day(on)) + minute * 60_000,
        "extract_date": day(on if landed is None else landed),
    }
    return {
        "isdeleted": False,
        "isactive": True,
        **date_fields,
        **record(entity, key, **values),
    }


def version(
    entity: Entity,
    key: str,
    start: date | str | None,
    end: date | str | None = OPEN_END,
    **values,
) -> dict:
    """Build a dump row equivalent to ``make_extract_row(entity, key)``, with ``values`` as overrides."""
    validity = {"effective_date": start and str(start), "end_date": end and str(end)}
    return {
        entity.key: key,
        "is_deleted": "False",
        "active": "1",
        **STORED_CREATED_DATES,
        **validity,
        **values,
    }


def page(
    records: list | None, response_id: int = 1, page_no: int = 1, **values
) -> dict:
    metadata = {"total_size": len(records or []), "done": True}
    return {
        "response_id": response_id,
        "page_no": page_no,
        "records": records,
        **metadata,
        **values,
    }


class DataFolder:
    """A test data directory on disk. Each write appends one Parquet file to a table."""

    def __init__(self, spark: SparkSession, path: Path):
        self.path = path
        self.source = Landing(spark, str(path))
        self._files, self._row_numbers = count(), count(1)

    def land(self, entity: Entity, *rows: dict) -> None:
        fields = [
            *(
                (name, _TYPES[data_type])
                for name, data_type in entity.source_types.items()
            ),
            _ATTRIBUTES,
        ]
        if entity == SUBMITTALS:
            pagination_fields = [
                ("response_id", pa.int64()),
                ("page_no", pa.int32()),
                ("total_size", pa.int64()),
            ]
            fields = [
                *pagination_fields,
                ("done", pa.bool_()),
                ("records", pa.list_(pa.struct(fields))),
            ]
        elif entity.dated:
            fields.append(("extract_date", pa.date32()))
        self._add(self.source.extract_path(entity), rows, fields)

    def dump(self, entity: Entity, *rows: dict) -> None:
        fields = [
            (name, _TYPES[form.raw_type]) for name, form in entity.stored_forms.items()
        ]
        numbered_rows = [{"row_no": next(self._row_numbers), **row} for row in rows]
        self._add(
            self.source.dump_path(entity),
            numbered_rows,
            [("row_no", pa.int64()), *fields],
        )

    def ship(self, *lines: tuple[str, int, str]) -> None:
        fields = [
            ("file_path", pa.string()),
            ("line_no", pa.int64()),
            ("line", pa.string()),
        ]
        self._add(
            self.source.log_path,
            [dict(zip(dict(fields), line)) for line in lines],
            fields,
        )

    def _add(self, table_path: str, rows: Iterable[dict], fields: list) -> None:
        file_index = next(self._files)
        path = Path(table_path) / f"part-{file_index}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(fields)), path)
        # The streaming file source processes files in modification time order.
        os.utime(path, (1_800_000_000 + file_index,) * 2)
