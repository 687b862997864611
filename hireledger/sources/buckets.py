"""Spark bucketing for path-based tables, so that a join on the bucket key shuffles only the other side.

Spark supports bucketed reads and writes only through its catalog, so each call temporarily registers the folder
as an external table. Dropping that table leaves the files intact.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

BUCKET_BYTES = 256 << 20
MIN_BUCKETS = 4
# The largest power of two that Spark allows. Beyond 16 TB, the bucket size grows instead of the bucket count.
MAX_BUCKETS = 65_536


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"hireledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class Buckets:
    """A hash bucketing spec: the bucket key and the number of buckets."""

    key: str
    count: int

    @classmethod
    def fitting(cls, key: str, size_bytes: int, folders: Iterable[str]) -> "Buckets":
        """Return a spec sized for ``size_bytes``, keeping the bucket count of ``folders`` until it must double."""
        existing_counts = [
            int(match[1])
            for folder in folders
            if (match := re.search(rf"-(\d+)-buckets-by-{key}\b", folder))
        ]
        required_count = min(
            1 << (size_bytes // BUCKET_BYTES).bit_length(), MAX_BUCKETS
        )
        return cls(key, max(MIN_BUCKETS, required_count, *existing_counts))

    @property
    def tag(self) -> str:
        """The folder name suffix that identifies this bucketing spec."""
        return f"-{self.count}-buckets-by-{self.key}"

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the bucket key into one partition per bucket."""
        return df.repartition(self.count, self.key)

    def save(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        """Write one file per bucket, sorted by key. The data must already be partitioned according to this spec."""
        with _temp_catalog_table(spark) as table_name:
            writer.bucketBy(self.count, self.key).sortBy(self.key).saveAsTable(
                table_name, "parquet", path=path
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a folder written by ``save`` as a bucketed table, already partitioned by key."""
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_catalog_table(spark) as table_name:
            bucket_clause = f"CLUSTERED BY (`{self.key}`) INTO {self.count} BUCKETS"
            spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            return spark.table(table_name)
