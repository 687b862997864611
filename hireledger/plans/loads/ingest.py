"""Ingest JSON Lines extracts, quarantining malformed lines so they do not fail the nightly run."""

import logging

from pyspark.sql import DataFrame

from hireledger.entities.spec import EXTRACT_DATE, Entity
from hireledger.sources.landing import Landing, read_json_extract
from hireledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def ingest_extract(entity: Entity, input_dir: str, target: Warehouse) -> DataFrame:
    """Read raw rows from a directory of JSON extracts, appending malformed lines to ``<entity>_unreadable_lines``."""
    records, malformed_lines = read_json_extract(target.spark, input_dir, entity)
    if count := target.table(f"{entity.name}_unreadable_lines").append_missing(
        malformed_lines.distinct()
    ):
        log.warning(
            "%s: %d unreadable lines set aside from %s", entity.name, count, input_dir
        )
    return records


def land_json_extract(
    entity: Entity, input_dir: str, landing: Landing, target: Warehouse
) -> None:
    """Append the valid rows of dated JSON extracts to the landing directory, partitioned by extract date.

    Ingesting the same files twice only creates duplicate rows, which all loads tolerate.
    """
    records = ingest_extract(entity, input_dir, target)
    records.write.mode("append").partitionBy(EXTRACT_DATE).parquet(
        landing.extract_path(entity)
    )
