"""Default dates and shared output formats for queries."""

import inspect
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from hireledger.entities import JOBS, PLACEMENTS, Entity
from hireledger.entities.jobs import JOB_COLUMN_SPEC
from hireledger.entities.placements import PLACEMENT_COLUMN_SPEC
from hireledger.operators.relational import union_batches

# History starts with the first load; the dumps were taken between the last stored day and the run date.
FIRST_LOAD = date(2023, 3, 6)
LAST_STORED_DAY = date(2025, 10, 27)
RUN_DATE = date(2025, 10, 28)

# The sentinel end date overflows the nanosecond timestamps of many clients, so listings cast end dates to strings.
END_DATE_TEXT = "CAST(end_date AS STRING) AS end_date"

_LISTINGS = {JOBS.name: JOB_COLUMN_SPEC, PLACEMENTS.name: PLACEMENT_COLUMN_SPEC}

# Parameters that are relative to the run date. Others, such as cutoffs and the full extract date, are fixed.
_RUN_RELATIVE_PARAMS = {
    "run_date",
    "stamp",
    "until",
    "new_since",
    "last_day",
    "last_known",
}


def shift_date_args(query: Callable, run_date: date) -> dict[str, Any]:
    """Return a query's date arguments for ``run_date``, preserving each default's offset from ``RUN_DATE``."""
    offset = run_date - RUN_DATE
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
    }
    shifted_args = {
        name: (day or RUN_DATE) + offset
        for name, day in defaults.items()
        if name in _RUN_RELATIVE_PARAMS
    }
    return shifted_args | ({"run_dates": [run_date]} if "run_dates" in defaults else {})


def get_listing_columns(entity: Entity) -> list[str]:
    return _LISTINGS.get(entity.name, entity.columns)


def select_listing_columns(
    versions: DataFrame,
    entity: Entity,
    numbered: bool = False,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Select the entity's listing columns and validity dates, with ``row_no`` first if ``numbered``."""
    leading_columns = ["row_no"] if numbered else []
    return versions.selectExpr(
        *leading_columns,
        *get_listing_columns(entity),
        "effective_date",
        END_DATE_TEXT,
        *extra,
    )


def union_entity_reports(
    entities: Sequence[Entity], report_fn: Callable[[Entity], DataFrame]
) -> DataFrame:
    """Union per-entity reports, prepending an ``entity`` column and renaming each key column to ``record_id``."""
    return union_batches(
        *(
            report_fn(entity)
            .withColumnRenamed(entity.key, "record_id")
            .selectExpr(f"'{entity.name}' AS entity", "*")
            for entity in entities
        )
    )
